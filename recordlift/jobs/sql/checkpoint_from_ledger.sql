-- One checkpoint per job from the newest entry of each of its batches.
WITH entries AS (
    SELECT * FROM batch_ledger
    QUALIFY row_number() OVER (PARTITION BY job_id, batch_number ORDER BY entry_id DESC) = 1
)
SELECT job_id, max(last_offset) AS last_offset, count(*) AS batch_count,
       sum(success_count + failed_count)::BIGINT AS total_processed,
       sum(success_count)::BIGINT AS success_count, sum(failed_count)::BIGINT AS failed_count,
       [id FOR id IN flatten(list(coalesce(failed_record_ids, []) ORDER BY batch_number)) IF id IS NOT NULL]
           AS failed_record_ids,
       max(saved_at) AS updated_at
FROM entries
GROUP BY job_id
