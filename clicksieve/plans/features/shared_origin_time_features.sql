-- Time features of the test clicks, with days counted from the first click of either table.
WITH times AS (SELECT click_time FROM train_clicks UNION ALL SELECT click_time FROM test_clicks)
SELECT DISTINCT
       click_id,
       (click_time::DATE - (SELECT min(click_time)::DATE FROM times))::INT AS time_index,
       second(click_time)::INT AS second_of_minute,
       minute(click_time)::INT AS minute_of_hour,
       hour(click_time)::INT AS hour_of_day,
       day(click_time)::INT AS day_of_month
FROM test_clicks
