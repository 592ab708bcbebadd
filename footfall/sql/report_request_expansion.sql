-- Report tasks: one per kept trigger (earliest per job and run date) and distinct store, with its period.
WITH kept AS (
    SELECT * FROM (
        SELECT *, CAST(fired_at AS DATE) AS run_date,
               row_number() OVER (PARTITION BY job, CAST(fired_at AS DATE) ORDER BY fired_at, request_id) AS rn
        FROM report_requests
    ) WHERE rn = 1
),
tasks AS (SELECT request_id, job, run_date, unnest(list_distinct(stores)) AS store_id FROM kept)
SELECT request_id, job, run_date, store_id,
       CAST(CASE job WHEN 'daily' THEN run_date - 1 WHEN 'weekly' THEN run_date - 7
                     WHEN 'monthly' THEN date_trunc('month', run_date - 1) END AS DATE) AS period_start,
       CAST(CASE job WHEN 'daily' THEN run_date - 1 WHEN 'weekly' THEN run_date - 1
                     WHEN 'monthly' THEN last_day(run_date - 1) END AS DATE) AS period_end
FROM tasks
