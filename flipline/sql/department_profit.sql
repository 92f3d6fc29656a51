-- Profitable listings per department: count, total and average net, best rank ratio.
SELECT dept, count(*) AS profitable, CAST(sum(net) AS DECIMAL(12, 2)) AS total_net,
       CAST(round_even(avg(net), 2) AS DECIMAL(12, 2)) AS avg_net, min(salesrank) AS best_ratio
FROM listings WHERE net > 0 GROUP BY dept
