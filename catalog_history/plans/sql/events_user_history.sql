-- Type-2 history of each user's daily last event type (greatest ts, then event id, per UTC day).
WITH daily AS (
  SELECT user_id, day_start, event_type FROM (
    SELECT user_id, CAST(epoch(date_trunc('day', ts)) AS BIGINT) AS day_start, event_type,
           row_number() OVER (PARTITION BY user_id, date_trunc('day', ts)
                              ORDER BY ts DESC, event_id DESC, event_type DESC) AS rn
    FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
  ) WHERE rn = 1
),
firsts AS (
  -- The first day's type, null included: a null first version never changes.
  SELECT user_id, event_type AS first_type, day_start AS first_day FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day_start) AS k FROM daily
  ) WHERE k = 1
),
present AS (
  SELECT d.user_id, d.day_start, d.event_type,
         lag(d.event_type) OVER (PARTITION BY d.user_id ORDER BY d.day_start) AS prev
  FROM daily d JOIN firsts f USING (user_id)
  WHERE f.first_type IS NOT NULL AND d.event_type IS NOT NULL
),
starts AS (
  SELECT user_id, event_type, day_start FROM present WHERE prev IS NULL OR prev <> event_type
  UNION ALL
  SELECT user_id, NULL, first_day FROM firsts WHERE first_type IS NULL
)
SELECT user_id, event_type, day_start AS valid_from,
       lead(day_start) OVER (PARTITION BY user_id ORDER BY day_start) AS valid_to,
       lead(day_start) OVER (PARTITION BY user_id ORDER BY day_start) IS NULL AS is_active
FROM starts
