-- needs: chosen_street_contexts
SELECT crime_id, districtName, context
FROM chosen_street_contexts
WHERE list_contains(list_transform(regexp_extract_all(context, '[\p{L}\p{Nd}]+'), lambda w: lower(w)), 'footage')
