, terms AS (
  SELECT lower(trim(patient_reaction_reactionmeddrapt)) AS term, count(*) AS n_rows FROM prepared_rows
  WHERE trim(patient_reaction_reactionmeddrapt) != '' GROUP BY 1
),
-- Texts are compared by character: each distinct one stands for itself as a single byte.
pairs AS (
  SELECT a.term, b.term AS suggested_term, a.n_rows, b.n_rows AS suggested_n_rows,
         list_distinct(list_concat(string_split(a.term, ''), string_split(b.term, ''))) AS signs
  FROM terms a JOIN terms b ON a.n_rows < b.n_rows AND abs(length(a.term) - length(b.term)) <= 2
)
SELECT term, suggested_term, distance, n_rows, suggested_n_rows FROM (
  SELECT *, levenshtein(
    array_to_string(list_transform(string_split(term, ''), lambda x: chr(32 + list_position(signs, x)::INT)), ''),
    array_to_string(list_transform(string_split(suggested_term, ''), lambda x: chr(32 + list_position(signs, x)::INT)), ''))::INT AS distance
  FROM pairs WHERE len(signs) < 95)
WHERE distance <= 2
