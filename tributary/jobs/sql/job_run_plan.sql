-- Full, initial or incremental load per job, with marks and filter.
SELECT j.job_id,
       CASE WHEN j.incremental_column IS NULL OR trim(j.incremental_column) = '' THEN 'FULL'
            WHEN w.job_id IS NULL OR w.extract_type = 'ALL_DATA' THEN 'INITIAL'
            ELSE 'INCREMENTAL' END AS load_kind,
       CASE WHEN j.incremental_column IS NULL OR trim(j.incremental_column) = '' THEN 'ALL_DATA'
            WHEN w.job_id IS NULL OR w.extract_type = 'ALL_DATA' THEN NULL
            ELSE w.extract_type END AS extract_type,
       CASE WHEN NOT (j.incremental_column IS NULL OR trim(j.incremental_column) = '')
             AND w.job_id IS NOT NULL AND w.extract_type <> 'ALL_DATA' THEN w.to_ts END AS mark_ts,
       CASE WHEN NOT (j.incremental_column IS NULL OR trim(j.incremental_column) = '')
             AND w.job_id IS NOT NULL AND w.extract_type <> 'ALL_DATA' THEN w.to_id END AS mark_id,
       CASE WHEN j.where_clause IS NULL OR trim(j.where_clause) = '' THEN NULL ELSE trim(j.where_clause) END AS filter
FROM repl_jobs j LEFT JOIN watermarks w USING (job_id)
