-- needs: parsed_outcome_lines
SELECT crime_id, month, outcome_type FROM parsed_outcome_lines
