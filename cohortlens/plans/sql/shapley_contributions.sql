-- Explains the caller's feature_rows with the deployed model by Shapley's own formula. Each leaf is
-- a game among the features on its path, whose coalitions are written as bit masks.
WITH RECURSIVE encoded AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY code_module, code_presentation, id_student, variant) AS row_no
    FROM $encoded_rows
),
nodes AS (SELECT * FROM model_nodes WHERE model_name = 'deployed'),
edges AS (
    SELECT c.node_id AS child, p.node_id AS parent, p.feature, p.threshold,
           c.node_id = p.left_id AS goes_left, c.cover / p.cover AS fraction
    FROM (SELECT *, unnest([left_id, right_id]) AS child FROM nodes WHERE NOT is_leaf) AS p
    JOIN nodes AS c ON c.node_id = p.child
),
paths AS (
    SELECT node_id AS leaf, node_id AS child FROM nodes WHERE is_leaf
    UNION ALL SELECT leaf, parent FROM paths JOIN edges USING (child)
),
players AS MATERIALIZED (
    SELECT leaf, feature, product(fraction) AS share,
           coalesce(max(threshold) FILTER (NOT goes_left), '-inf') AS above,
           coalesce(min(threshold) FILTER (goes_left), 'inf') AS up_to,
           1 << (row_number() OVER (PARTITION BY leaf ORDER BY feature) - 1) AS flag,
           count(*) OVER (PARTITION BY leaf) AS n_players
    FROM paths JOIN edges USING (child)
    GROUP BY leaf, feature
),
coalitions AS MATERIALIZED (
    SELECT leaf, members, bit_count(members) AS size,
           product(CASE WHEN members & flag = 0 THEN share ELSE 1 END) / gamma(n_players + 1) AS reach,
           reach * gamma(greatest(size, 1)) * gamma(n_players - size + 1) AS if_member,
           -reach * gamma(size + 1) * gamma(greatest(n_players - size, 1)) AS if_outsider
    FROM (SELECT *, unnest(range(1 << n_players)) AS members FROM players)
    GROUP BY leaf, members, n_players
),
patterns AS MATERIALIZED (
    SELECT row_no, leaf,
           bit_or(CASE WHEN feature_value > above AND feature_value <= up_to THEN flag ELSE 0 END)
               AS on_path
    FROM encoded JOIN players USING (feature)
    GROUP BY row_no, leaf
),
reaching AS MATERIALIZED (
    SELECT leaf, on_path, members, if_member, if_outsider
    FROM (SELECT DISTINCT leaf, on_path FROM patterns) JOIN coalitions USING (leaf)
    WHERE members & on_path = members
),
payoffs AS MATERIALIZED (
    SELECT leaf, on_path, players.feature,
           sum(leaf_value * CASE WHEN members & flag = 0 THEN if_outsider ELSE if_member END) AS payoff
    FROM reaching JOIN players USING (leaf) JOIN nodes ON node_id = leaf
    GROUP BY ALL
),
summed AS (
    SELECT row_no, feature, sum(payoff) AS total
    FROM patterns JOIN payoffs USING (leaf, on_path) GROUP BY ALL
),
trees AS (SELECT weighted_avg(leaf_value, cover) AS base FROM nodes WHERE is_leaf GROUP BY tree_no)
SELECT code_module, code_presentation, id_student, variant, feature, feature_value,
       coalesce(total, 0) / (SELECT count(*) FROM trees) AS shap_value,
       (SELECT avg(base) FROM trees) AS base_value
FROM encoded LEFT JOIN summed USING (row_no, feature)
