"""Reference SQL for the status projection. The other models have no single expected result."""

from duebook.queries.shared_sql import POLICY_WINDOW

POLICY_STATUS_PROJECTION = f"""
    WITH RECURSIVE pairs AS (
        SELECT policy_status AS source, lead(policy_status) OVER {POLICY_WINDOW} AS target
        FROM staged_transactions WHERE policy_status IS NOT NULL),
    statuses AS (
        SELECT source, count(target) AS departures, count(*) - count(target) AS policies
        FROM pairs GROUP BY source),
    chances AS (
        SELECT source, target, count(*) / departures AS chance
        FROM pairs JOIN statuses USING (source) WHERE target IS NOT NULL
        GROUP BY source, target, departures
        UNION ALL SELECT source, source, if(departures = 0, 1, 0) FROM statuses),
    projection(step, policy_status, expected_policies) AS (
        SELECT 0::BIGINT, source, policies::DOUBLE FROM statuses
        UNION ALL
        SELECT step + 1, target, sum(expected_policies * chance)
        FROM projection JOIN chances ON source = policy_status
        WHERE step < 24 GROUP BY step, target)
    SELECT * FROM projection"""
