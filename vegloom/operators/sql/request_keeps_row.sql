-- Whether a row of request_tokens keeps an observation.
valid
AND (survey_tokens = []
    OR len([t FOR t IN survey_tokens IF numero_releve LIKE '%' || t || '%' ESCAPE '\']) > 0)
AND (observer_tokens = []
    OR len([t FOR t IN observer_tokens IF observateurs LIKE '%' || t || '%' ESCAPE '\']) > 0)
AND (date_tokens = [] OR list_contains(date_tokens, date_min::VARCHAR))
