-- needs: outcome_histories
SELECT h.history[i].outcome_type AS from_outcome, h.history[i + 1].outcome_type AS to_outcome,
       count(*) AS transitions
FROM outcome_histories h, range(1, len(h.history)) r(i)
GROUP BY ALL
