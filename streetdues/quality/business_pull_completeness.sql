-- The pages that each pull has, repeats and misses.
WITH standing AS (
    SELECT *, count(*) OVER (PARTITION BY pull_id, page_no) AS fetches FROM business_pages
    QUALIFY row_number() OVER (PARTITION BY pull_id, page_no ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT pull_id AS PullId, count(*) AS Pages, sum(fetches - 1)::BIGINT AS RepeatedPages, max(page_no) AS LastPage,
    greatest(LastPage, 0) - count(*) FILTER (page_no >= 1) AS MissingPages,
    sum(coalesce(len(features), 0))::BIGINT AS Features,
    MissingPages = 0 AND NOT arg_max(coalesce(more_pages, false), page_no) AS Complete
FROM standing GROUP BY pull_id
