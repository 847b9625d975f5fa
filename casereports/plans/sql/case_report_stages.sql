-- Shared stages of the case-report facts, in DuckDB SQL over the raw tables:
-- header checks, accepted rows, prepared rows, cases and the dataset registry.
WITH file_checks AS (
  SELECT source_file, dataset_id, loaded_at,
         list_transform(headers, lambda h: lower(regexp_replace(h, '^\s+|\s+$', '', 'g'))) AS normalized_headers
  FROM source_files
),
file_status AS (
  SELECT *,
         list_sort(list_distinct(list_filter(normalized_headers,
           lambda h: len(list_filter(normalized_headers, lambda o: o = h)) > 1))) AS duplicate_headers
  FROM file_checks
),
accepted AS (
  SELECT source_file FROM file_status WHERE len(duplicate_headers) = 0
),
raw_rows AS (
  SELECT DISTINCT r.dataset_id, r.source_file, r.row_pos, r.loaded_at,
    CASE WHEN r.safetyreportid IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.safetyreportid END AS safetyreportid,
    CASE WHEN r.safetyreportversion IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.safetyreportversion END AS safetyreportversion,
    CASE WHEN r.receivedate IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.receivedate END AS receivedate,
    CASE WHEN r.receiptdate IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.receiptdate END AS receiptdate,
    CASE WHEN r.serious IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.serious END AS serious,
    CASE WHEN r.patient_patientonsetage IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.patient_patientonsetage END AS patient_patientonsetage,
    CASE WHEN r.patient_patientonsetageunit IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.patient_patientonsetageunit END AS patient_patientonsetageunit,
    CASE WHEN r.patient_patientsex IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.patient_patientsex END AS patient_patientsex,
    CASE WHEN r.occurcountry IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.occurcountry END AS occurcountry,
    CASE WHEN r.patient_reaction_reactionmeddrapt IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.patient_reaction_reactionmeddrapt END AS patient_reaction_reactionmeddrapt,
    CASE WHEN r.patient_reaction_reactionoutcome IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.patient_reaction_reactionoutcome END AS patient_reaction_reactionoutcome,
    CASE WHEN r.seriousnessdeath IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.seriousnessdeath END AS seriousnessdeath,
    CASE WHEN r.seriousnesslifethreatening IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.seriousnesslifethreatening END AS seriousnesslifethreatening,
    CASE WHEN r.seriousnesshospitalization IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.seriousnesshospitalization END AS seriousnesshospitalization,
    CASE WHEN r.seriousnessdisabling IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.seriousnessdisabling END AS seriousnessdisabling,
    CASE WHEN r.seriousnesscongenitalanomali IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.seriousnesscongenitalanomali END AS seriousnesscongenitalanomali,
    CASE WHEN r.seriousnessother IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.seriousnessother END AS seriousnessother,
    CASE WHEN r.patient_drug_medicinalproduct IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.patient_drug_medicinalproduct END AS patient_drug_medicinalproduct,
    CASE WHEN r.companynumb IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.companynumb END AS companynumb,
    CASE WHEN r.case_narrative IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.case_narrative END AS case_narrative
  FROM icsr_rows r SEMI JOIN accepted a ON r.source_file = a.source_file
),
prepared AS (
  SELECT *,
    CASE WHEN regexp_full_match(receivedate, '[0-9]{8}') THEN CAST(try_strptime(receivedate, '%Y%m%d') AS DATE)
         WHEN regexp_full_match(receivedate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(receivedate, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(receivedate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(receivedate, '%Y-%m-%d %H:%M:%S') AS DATE) END AS receive_date,
    coalesce(lower(serious) = 'serious', false) AS is_serious,
    CASE WHEN regexp_full_match(trim(patient_patientonsetage), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trim(patient_patientonsetage) AS DOUBLE) END AS age
  FROM raw_rows
),
prepared_rows AS (
  SELECT *,
    CASE WHEN age > 0 AND age <= 17 THEN '0-17'
         WHEN age > 17 AND age <= 64 THEN '18-64'
         WHEN age > 64 AND age <= 120 THEN '65+' END AS age_group
  FROM prepared
),
cases AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, safetyreportid
                                 ORDER BY loaded_at, source_file, row_pos) AS rn
    FROM prepared_rows) WHERE rn = 1
),
present AS (
  SELECT dataset_id, list_sort(list(DISTINCT h)) AS present_columns
  FROM (SELECT dataset_id, unnest(normalized_headers) AS h FROM file_status WHERE len(duplicate_headers) = 0)
  GROUP BY dataset_id
),
registry AS (
  SELECT d.dataset_id,
         coalesce(p.present_columns, CAST([] AS VARCHAR[])) AS present_columns,
         CAST(coalesce(f.n_files, 0) AS BIGINT) AS n_files,
         CAST(coalesce(f.n_rejected_files, 0) AS BIGINT) AS n_rejected_files,
         CAST(coalesce(r.n_rows, 0) AS BIGINT) AS n_rows
  FROM safety_datasets d
  LEFT JOIN (SELECT dataset_id,
                    count(*) FILTER (WHERE len(duplicate_headers) = 0) AS n_files,
                    count(*) FILTER (WHERE len(duplicate_headers) > 0) AS n_rejected_files
             FROM file_status GROUP BY dataset_id) f USING (dataset_id)
  LEFT JOIN present p USING (dataset_id)
  LEFT JOIN (SELECT dataset_id, count(*) AS n_rows FROM raw_rows GROUP BY dataset_id) r USING (dataset_id)
)
