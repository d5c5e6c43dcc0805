SELECT
    company_key,
    any_value(value) FILTER (item = 'PER') AS per_r,
    any_value(value) FILTER (item = 'PBR') AS pbr_r,
    any_value(value) FILTER (item = 'ROE') / 100 AS roe_r,
    any_value(value) FILTER (item = 'ROS') AS ros_r,
    any_value(value) FILTER (item = 'S/A') AS sa_r,
    any_value(value) FILTER (item = 'A/E') AS ae_r
FROM newest_snapshot_values WHERE feed = 'summary' AND item IN ('PER', 'PBR', 'ROE', 'ROS', 'S/A', 'A/E') GROUP BY ALL
