-- Each replication step ends when the run's next step begins.
WITH events AS (SELECT DISTINCT run_id, step_name, step_start_time FROM run_events),
ordered AS (
  SELECT *, lead(step_start_time) OVER (PARTITION BY run_id ORDER BY step_start_time, step_name) AS step_end_time
  FROM events
)
SELECT run_id, step_name, step_start_time, step_end_time,
       (epoch_us(step_end_time) - epoch_us(step_start_time)) / 1e6 AS duration_s
FROM ordered
