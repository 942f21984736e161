WITH RECURSIVE staff AS (
    SELECT positionseq, last(managerseq ORDER BY effectivestartdate, managerseq NULLS FIRST) AS managerseq
    FROM live_positions
    WHERE effectivestartdate <= DATE '2024-10-31' AND DATE '2024-10-31' < effectiveenddate
    GROUP BY positionseq
),
nodes AS (
    SELECT positionseq, (SELECT m.positionseq FROM staff m WHERE m.positionseq = s.managerseq) AS manager,
        (SELECT coalesce(sum(amount), 0) FROM commission_credits c WHERE c.positionseq = s.positionseq) AS own
    FROM staff s
),
walk AS (
    SELECT positionseq AS member, own, positionseq AS reached, manager, [positionseq] AS passed FROM nodes
    UNION ALL
    SELECT member, w.own, n.positionseq, n.manager, list_append(passed, n.positionseq)
    FROM walk w JOIN nodes n ON n.positionseq = w.manager
    WHERE w.manager NOT IN passed
),
upward AS (
    SELECT member AS positionseq, min(reached) FILTER (manager IS NULL) AS root_positionseq,
        min(len(passed) - 1) FILTER (manager IS NULL)::INT AS depth, bool_or(manager = member) IS TRUE AS in_loop
    FROM walk GROUP BY member
),
teams AS (SELECT reached AS positionseq, count(*) AS team_size, sum(own) AS team FROM walk GROUP BY reached)
SELECT upward.*, team_size, own::DECIMAL(28, 2) AS own_commission, team::DECIMAL(28, 2) AS team_commission
FROM upward JOIN teams USING (positionseq) JOIN nodes USING (positionseq)
