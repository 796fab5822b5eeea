-- Reading the exported files back must give the city mart itself.
SELECT * FROM $city_performance
