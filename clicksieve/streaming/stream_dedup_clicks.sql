-- The clean clicks once the whole labelled feed has arrived.
SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks
