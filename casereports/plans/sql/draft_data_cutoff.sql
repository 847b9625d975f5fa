, drafts AS (SELECT DISTINCT draft_id, dataset_id, generated_at FROM section_drafts),
known_files AS (
  SELECT d.draft_id, max(struct_pack(loaded_at := f.loaded_at, source_file := f.source_file)) AS last_file
  FROM drafts d JOIN file_status f ON f.dataset_id = d.dataset_id AND f.loaded_at <= d.generated_at AND len(f.duplicate_headers) = 0 GROUP BY 1
),
load_times AS (SELECT dataset_id, loaded_at, count(*) AS n, count(*) FILTER (WHERE is_serious) AS n_serious FROM cases GROUP BY 1, 2)
SELECT d.draft_id, d.dataset_id, d.generated_at, any_value(f.last_file.source_file) AS last_source_file, any_value(f.last_file.loaded_at) AS last_loaded_at,
       coalesce(sum(c.n) FILTER (WHERE c.loaded_at <= d.generated_at), 0)::BIGINT AS total_cases,
       coalesce(sum(c.n_serious) FILTER (WHERE c.loaded_at <= d.generated_at), 0)::BIGINT AS serious_cases,
       coalesce(sum(c.n) FILTER (WHERE c.loaded_at > d.generated_at), 0)::BIGINT AS later_cases
FROM drafts d LEFT JOIN known_files f USING (draft_id) LEFT JOIN load_times c ON c.dataset_id = d.dataset_id
GROUP BY d.draft_id, d.dataset_id, d.generated_at
