SELECT dataset_id, 'age_groups' AS part, age_group AS label, n, ord FROM ({age_distribution})
UNION ALL
SELECT dataset_id, 'sex', patient_patientsex, n, ord FROM ({sex_distribution})
UNION ALL
SELECT dataset_id, 'top_countries', occurcountry, n, ord FROM ({top_countries})
