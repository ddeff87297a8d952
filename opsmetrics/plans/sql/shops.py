"""Reference SQL of the similar shops, default run date 2022-03-15."""

QUERIES = {
    "similar_shops": """
WITH buyers AS (
    SELECT DISTINCT shopid, userid FROM market_sales
    WHERE is_shop_excluded = 0 AND shopid <> 0
        AND userid IN (SELECT user_id FROM user_snapshots WHERE biz_date = DATE '2022-03-14' AND status = 1)
), sizes AS (SELECT shopid, count(*) AS size FROM buyers GROUP BY shopid),
pairs AS (
    SELECT a.shopid, b.shopid AS other_shopid, count(*) AS shared_buyers
    FROM buyers a JOIN buyers b ON a.userid = b.userid AND a.shopid <> b.shopid GROUP BY a.shopid, b.shopid
), scored AS (
    SELECT p.*, shared_buyers / (s.size + o.size - shared_buyers) AS overlap
    FROM pairs p JOIN sizes s ON s.shopid = p.shopid JOIN sizes o ON o.shopid = p.other_shopid
)
SELECT shopid, row_number() OVER (PARTITION BY shopid ORDER BY overlap DESC, other_shopid) AS rank, other_shopid, shared_buyers, overlap
FROM scored QUALIFY rank <= 10
""",
}
