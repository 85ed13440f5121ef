WITH e AS (
  SELECT user_id, ts, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS later
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), n AS (SELECT user_id, ts, count(*) FILTER (later) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM n GROUP BY user_id, session
