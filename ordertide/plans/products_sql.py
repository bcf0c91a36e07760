"""DuckDB SQL for the product reports."""

from ordertide.plans.events_sql import ARCHIVED, CANCELLATIONS, LIVE_VALUE

_PRICED_FILTER = "FILTER (event_type <> 'CANCELLED' AND price IS NOT NULL)"

PRODUCT_DAILY_SUMMARY = f"""
WITH {ARCHIVED}
SELECT event_time::DATE AS date, product_id,
    CAST(sum(quantity) FILTER (event_type <> 'CANCELLED') AS BIGINT) AS units,
    {LIVE_VALUE} AS total_order_value, {CANCELLATIONS} AS cancelled_count,
    first(price ORDER BY event_time, arrival_id) {_PRICED_FILTER} AS first_price,
    min(price) {_PRICED_FILTER} AS low_price, max(price) {_PRICED_FILTER} AS high_price,
    last(price ORDER BY event_time, arrival_id) {_PRICED_FILTER} AS last_price
FROM archived WHERE product_id IS NOT NULL GROUP BY ALL"""

# The `purchases` CTE selects CREATED events with non-null customer and product IDs.
PURCHASES = f"""{ARCHIVED},
purchases AS (
    SELECT * FROM archived
    WHERE event_type = 'CREATED' AND customer_id IS NOT NULL AND product_id IS NOT NULL)"""


def _build_extend_itemsets_sql(itemsets_cte: str) -> str:
    return f"""
    SELECT basket, list_append(s.products, c.product_id) AS products
    FROM {itemsets_cte} AS s JOIN contents AS c USING (basket) WHERE c.product_id > s.products[-1]
    QUALIFY count(*) OVER (PARTITION BY s.products, c.product_id) * 1000
        >= (SELECT greatest(3000, baskets) FROM total)"""


FREQUENT_PRODUCT_SETS = f"""
WITH {PURCHASES},
contents AS (
    SELECT DISTINCT product_id,
        dense_rank() OVER (ORDER BY customer_id, date_trunc('hour', event_time)) AS basket
    FROM purchases),
total AS (SELECT count(DISTINCT basket) AS baskets FROM contents),
ones AS (SELECT basket, [product_id] AS products FROM contents),
twos AS ({_build_extend_itemsets_sql("ones")}),
threes AS ({_build_extend_itemsets_sql("twos")}),
fours AS ({_build_extend_itemsets_sql("threes")})
SELECT products, len(products)::INT AS set_size, count(*) AS basket_count,
    count(*) / (SELECT baskets FROM total) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY products"""
