-- Once the stream has caught up, the live mart must equal the rebuilt one.
SELECT * FROM $daily_sales
