-- Each saved request's tokens, and whether its dates are all real.
SELECT *, len([
    d FOR d IN date_tokens
    IF d LIKE '0000%' OR length(d) <> 10 OR try_cast(d AS DATE)::VARCHAR IS DISTINCT FROM d
]) = 0 AS valid
FROM (
    SELECT request_id,
        [trim(t) FOR t IN split(coalesce(surveys, ''), ',') IF trim(t) <> ''] AS survey_tokens,
        [trim(t) FOR t IN split(coalesce(observers, ''), ',') IF trim(t) <> ''] AS observer_tokens,
        [trim(t) FOR t IN split(coalesce(dates, ''), ',') IF trim(t) <> ''] AS date_tokens
    FROM export_requests
)
