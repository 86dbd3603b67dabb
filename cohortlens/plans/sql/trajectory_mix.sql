SELECT trajectory, count(id_student) AS n
FROM (VALUES ('falling'), ('stable'), ('rising')) AS directions(trajectory)
LEFT JOIN $trajectory_wide USING (trajectory)
GROUP BY trajectory
