-- key: id
-- Stored runs newest first (ties by id), numbered, with a UTC day/month/year hour:minute label.
SELECT row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS position, id, "timestamp", mode, status, total_time,
       strftime(timezone('UTC', "timestamp"), '%d/%m/%Y %H:%M') AS label
FROM run_history
