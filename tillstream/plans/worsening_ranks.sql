-- Saved rank lists, ordered by hour then rank, whose ranks strictly increase entry after entry.
WITH saved AS (
    SELECT snapshot_id, department, list_sort(ranks) AS ranks
    FROM rank_lists
)
SELECT snapshot_id, department, ranks
FROM saved
WHERE len(ranks) >= 3
  AND list_bool_and(list_transform(ranks, lambda x: x.epoch_hour IS NOT NULL AND x.rank IS NOT NULL))
  AND list_bool_and(list_transform(range(2, len(ranks) + 1), lambda i: ranks[i].rank > ranks[i - 1].rank))
