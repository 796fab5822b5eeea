SELECT 'channel_distribution' AS report, 'silver' AS source_layer, count(*) AS row_count
FROM $channel_distribution
UNION ALL SELECT 'monthly_trend', 'silver', count(*) FROM $monthly_trend
UNION ALL SELECT 'returns_by_family_tier', 'silver', count(*) FROM $returns_by_family_tier
UNION ALL SELECT 'net_negative_segments', 'silver', count(*) FROM $net_negative_segments
UNION ALL SELECT 'event_day_impact', 'silver', count(*) FROM $event_day_impact
UNION ALL SELECT 'city_revenue_ranking', 'silver', count(*) FROM $city_revenue_ranking
UNION ALL SELECT 'event_return_crosstab', 'silver', count(*) FROM $event_return_crosstab
UNION ALL SELECT 'payment_crosstab', 'silver', count(*) FROM $payment_crosstab
UNION ALL SELECT 'annual_channel_summary', 'gold', count(*) FROM $annual_channel_summary
UNION ALL SELECT 'monthly_channel_summary', 'gold', count(*) FROM $monthly_channel_summary
UNION ALL SELECT 'top_skus_per_year', 'gold', count(*) FROM $top_skus_per_year
UNION ALL SELECT 'bottom_skus_per_year', 'gold', count(*) FROM $bottom_skus_per_year
UNION ALL SELECT 'city_leaderboard', 'gold', count(*) FROM $city_leaderboard
UNION ALL SELECT 'event_uplift_summary', 'gold', count(*) FROM $event_uplift_summary
UNION ALL SELECT 'family_return_uplift', 'gold', count(*) FROM $family_return_uplift
