-- In New York, the first default run falls on 10 March and the other two on 1 April.
(WITH run AS (SELECT DATE '2024-03-10' AS today) FROM {{ publication }})
UNION ALL
(WITH run AS (SELECT DATE '2024-04-01' AS today) FROM {{ publication }})
