-- needs: chosen_street_contexts
SELECT word, count(*) AS occurrences, count(DISTINCT crime_id) AS crimes
FROM (SELECT crime_id, lower(unnest(regexp_extract_all(context, '[\p{L}\p{Nd}]+'))) AS word
      FROM chosen_street_contexts) w
GROUP BY word
