-- Transaction ids on two or more rows, with their distinct versions and amounts.
SELECT id,
       count(*)::BIGINT AS copies,
       count(DISTINCT (id, order_id, order_time, store_number, department, register, amount, upc, name,
                       description))::BIGINT AS versions,
       list_sort(list(DISTINCT amount)) AS amounts
FROM pos_history
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) >= 2
