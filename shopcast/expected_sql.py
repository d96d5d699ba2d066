"""Expected results of the jobs whose output plain SQL can state.

Each constant computes, over views named ``daily_sales``, ``products``,
``product_categories`` and ``forecast_grid``, what the job of the same name
in ``shopcast.jobs`` returns. The text is written for DuckDB and serves as an
independent statement of the expected result in tests; the jobs themselves
never run it.
"""

# A sale day: the date text trimmed of spaces, when it is YYYY-MM-DD and a real day.
_SALES_WITH_DAY = """
s AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(date, ' '), '%Y-%m-%d') AS DATE) END AS day
  FROM daily_sales
)"""

_PRICE = "CASE WHEN isnan(item_price) THEN NULL ELSE item_price END"

# Monthly groups of positive-count records with a day and a shop.
_GROUPS = f"""
g AS (
  SELECT shop_id, item_id,
         CAST((year(day) - 2013) * 12 + month(day) AS INTEGER) AS date_block_num,
         SUM(item_cnt_day) AS units,
         COUNT(*) AS records,
         AVG({_PRICE}) AS item_price,
         CAST(year(day) AS INTEGER) AS date_year,
         CAST(month(day) AS INTEGER) AS date_month
  FROM s
  WHERE day IS NOT NULL AND shop_id IS NOT NULL AND item_cnt_day > 0
  GROUP BY shop_id, item_id, year(day), month(day)
)"""

_ITEM_INFO = """
info AS (
  SELECT p.item_id, p.item_name, p.item_category_id, c.item_category_name
  FROM products p JOIN product_categories c ON p.item_category_id = c.item_category_id
)"""

_CLIP = "CASE WHEN {0} < 0 THEN 0.0 WHEN {0} > 20 THEN 20.0 ELSE {0} END"

_FEATURE_SELECT = f"""
  SELECT g.shop_id, g.item_id, g.date_block_num, {_CLIP.format('g.units')} AS item_cnt_month,
         g.date_year, g.date_month, g.item_price,
         info.item_name, info.item_category_id, info.item_category_name"""

ITEM_INFO_SQL = f"WITH {_ITEM_INFO} SELECT * FROM info"

MONTHLY_FEATURES_SQL = f"""
WITH {_SALES_WITH_DAY}, {_GROUPS}, {_ITEM_INFO}
{_FEATURE_SELECT}
FROM g JOIN info ON g.item_id = info.item_id
"""

SORTED_MONTHLY_FEATURES_SQL = f"""
WITH f AS ({MONTHLY_FEATURES_SQL})
SELECT row_number() OVER (ORDER BY date_block_num, shop_id, item_id) AS position, *
FROM f
"""

MONTHLY_UNITS_SQL = f"WITH {_SALES_WITH_DAY}, {_GROUPS} SELECT shop_id, item_id, date_block_num, units, records FROM g"

MONTHLY_MEAN_PRICE_SQL = f"WITH {_SALES_WITH_DAY}, {_GROUPS} SELECT shop_id, item_id, date_block_num, item_price FROM g"

MONTHLY_FIRST_VALUE_SQL = (
    f"WITH {_SALES_WITH_DAY}, {_GROUPS} SELECT shop_id, item_id, date_block_num, date_year, date_month FROM g"
)

CLIPPED_MONTHLY_UNITS_SQL = f"""
WITH {_SALES_WITH_DAY}, {_GROUPS}
SELECT shop_id, item_id, date_block_num, units, {_CLIP.format('units')} AS item_cnt_month FROM g
"""

UNMATCHED_MONTHLY_GROUPS_SQL = f"""
WITH {_SALES_WITH_DAY}, {_GROUPS}
SELECT g.shop_id, g.item_id, g.date_block_num,
       CASE WHEN p.item_id IS NULL THEN 'unknown_item'
            WHEN p.item_category_id IS NULL THEN 'null_category'
            ELSE 'unknown_category' END AS reason,
       g.units
FROM g
LEFT JOIN products p ON g.item_id = p.item_id
LEFT JOIN product_categories c ON p.item_category_id = c.item_category_id
WHERE c.item_category_id IS NULL
"""

PARSE_SALE_DATES_SQL = f"""
WITH {_SALES_WITH_DAY}
SELECT date, day, COUNT(*) AS rows FROM s GROUP BY date, day
"""

FILTER_POSITIVE_SALES_SQL = "SELECT * FROM daily_sales WHERE item_cnt_day > 0"

FILTER_NON_NEGATIVE_SALES_SQL = "SELECT * FROM daily_sales WHERE item_cnt_day >= 0"

_IN_OCTOBER = "day >= DATE '2015-10-01' AND day < DATE '2015-11-01'"

OCTOBER_SALES_SQL = f"""
WITH {_SALES_WITH_DAY}
SELECT day AS date, shop_id, item_id, item_price, item_cnt_day, TRUE AS is_last_month
FROM s WHERE {_IN_OCTOBER}
"""

OCTOBER_SALE_DAYS_SQL = f"WITH {_SALES_WITH_DAY} SELECT day AS date FROM s WHERE {_IN_OCTOBER}"

DAILY_MONTH_FIELDS_SQL = f"""
WITH {_SALES_WITH_DAY}
SELECT day AS date, shop_id, item_id, item_cnt_day,
       CAST(year(day) AS INTEGER) AS date_year, CAST(month(day) AS INTEGER) AS date_month,
       CAST((year(day) - 2013) * 12 + month(day) AS INTEGER) AS date_block_num
FROM s WHERE day IS NOT NULL
"""

INGEST_SALES_SQL = f"""
WITH {_SALES_WITH_DAY}
SELECT day AS date, date_block_num, shop_id, item_id, {_PRICE} AS item_price, item_cnt_day, loaded_at
FROM s WHERE day IS NOT NULL AND shop_id IS NOT NULL
"""

INGEST_DIMENSIONS_SQL = """
SELECT 'products' AS table_name, 'duplicate_id' AS check_name,
       CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM products GROUP BY item_id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'products', 'null_category', CAST(COUNT(*) FILTER (WHERE item_category_id IS NULL) AS BIGINT) FROM products
UNION ALL
SELECT 'products', 'unknown_category', CAST(COUNT(*) AS BIGINT) FROM products p
 WHERE p.item_category_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM product_categories c WHERE c.item_category_id = p.item_category_id)
UNION ALL
SELECT 'product_categories', 'duplicate_id',
       CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM product_categories GROUP BY item_category_id HAVING COUNT(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'forecast_grid', 'duplicate_id',
       CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM forecast_grid GROUP BY ID HAVING COUNT(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'forecast_grid', 'duplicate_pair',
       CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM forecast_grid GROUP BY shop_id, item_id
                                          HAVING COUNT(DISTINCT ID) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'forecast_grid', 'unknown_item', CAST(COUNT(*) AS BIGINT) FROM forecast_grid g
 WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.item_id = g.item_id)
UNION ALL
SELECT 'forecast_grid', 'null_key', CAST(COUNT(*) FILTER (WHERE shop_id IS NULL OR item_id IS NULL) AS BIGINT)
FROM forecast_grid
"""


def _split_sql(ranges: list[tuple[str, str, str]]) -> str:
    cases = " ".join(
        f"WHEN day >= DATE '{start}' AND day < DATE '{end}' THEN '{name}'" for name, start, end in ranges
    )
    return f"""
WITH {_SALES_WITH_DAY},
labelled AS (SELECT *, CASE {cases} END AS split FROM s)
SELECT split, day AS date, date_block_num, shop_id, item_id, {_PRICE} AS item_price, item_cnt_day, loaded_at
FROM labelled WHERE split IS NOT NULL
"""


_TWO_WAY = [("train", "2000-01-01", "2015-10-01"), ("val", "2015-10-01", "2015-11-01")]
_THREE_WAY = [
    ("train", "2000-01-01", "2015-09-01"),
    ("val", "2015-09-01", "2015-10-01"),
    ("test", "2015-10-01", "2015-11-01"),
]

SPLIT_SALES_SQL = _split_sql(_TWO_WAY)
SPLIT_THREE_WAY_SQL = _split_sql(_THREE_WAY)


def _build_features_sql(split_sql: str) -> str:
    return f"""
WITH sp AS ({split_sql}), {_ITEM_INFO},
g AS (
  SELECT split, shop_id, item_id,
         CAST((year(date) - 2013) * 12 + month(date) AS INTEGER) AS date_block_num,
         SUM(item_cnt_day) AS units, AVG(item_price) AS item_price,
         CAST(year(date) AS INTEGER) AS date_year, CAST(month(date) AS INTEGER) AS date_month
  FROM sp WHERE item_cnt_day > 0 AND shop_id IS NOT NULL
  GROUP BY split, shop_id, item_id, year(date), month(date)
)
SELECT g.split, g.shop_id, g.item_id, g.date_block_num, {_CLIP.format('g.units')} AS item_cnt_month,
       g.date_year, g.date_month, g.item_price, info.item_name, info.item_category_id, info.item_category_name
FROM g JOIN info ON g.item_id = info.item_id
"""


BUILD_FEATURES_SQL = _build_features_sql(SPLIT_SALES_SQL)
BUILD_FEATURES_THREE_WAY_SQL = _build_features_sql(SPLIT_THREE_WAY_SQL)

LAST_RECORD_PER_PAIR_SQL = f"""
WITH {_SALES_WITH_DAY},
c AS (
  SELECT shop_id, item_id, day AS date, item_price, item_cnt_day,
         row_number() OVER (PARTITION BY shop_id, item_id
                            ORDER BY day DESC, item_cnt_day DESC, {_PRICE} DESC NULLS LAST,
                                     item_price DESC NULLS LAST) AS rn
  FROM s WHERE {_IN_OCTOBER} AND shop_id IS NOT NULL AND item_cnt_day >= 0
)
SELECT shop_id, item_id, date, item_price, item_cnt_day FROM c WHERE rn = 1
"""

GRID_LAST_RECORD_SQL = f"""
WITH lr AS ({LAST_RECORD_PER_PAIR_SQL})
SELECT g.ID, g.shop_id, g.item_id, lr.date, lr.item_price, lr.item_cnt_day
FROM forecast_grid g LEFT JOIN lr ON g.shop_id = lr.shop_id AND g.item_id = lr.item_id
"""

SUM_BY_GRID_ID_SQL = f"""
WITH a AS ({GRID_LAST_RECORD_SQL})
SELECT ID, COALESCE(SUM(item_cnt_day), 0.0) AS units FROM a GROUP BY ID
"""

LAST_VALUE_BASELINE_SQL = f"""
WITH u AS ({SUM_BY_GRID_ID_SQL})
SELECT ID, {_CLIP.format('units')} AS item_cnt_month FROM u
"""

_VALIDATION_FEATURES = f"val AS (SELECT * FROM ({BUILD_FEATURES_SQL}) WHERE split = 'val')"

BASELINE_GRID_RMSE_SQL = f"""
WITH {_VALIDATION_FEATURES}, fc AS ({LAST_VALUE_BASELINE_SQL})
SELECT sqrt(avg(power(COALESCE(val.item_cnt_month, 0.0) - fc.item_cnt_month, 2))) AS rmse,
       COUNT(*) AS rows, COUNT(val.item_cnt_month) AS matched
FROM forecast_grid g
LEFT JOIN val ON g.shop_id = val.shop_id AND g.item_id = val.item_id
JOIN fc ON fc.ID = g.ID
"""

_SCORED = f"""
{_VALIDATION_FEATURES},
scored AS (SELECT *, CAST((item_id + shop_id) % 27 - 3 AS DOUBLE) AS prediction FROM val)"""

GRID_JOIN_SCORED_SQL = f"""
WITH {_SCORED}
SELECT g.ID, g.shop_id, g.item_id, scored.item_cnt_month, scored.prediction
FROM forecast_grid g LEFT JOIN scored ON g.shop_id = scored.shop_id AND g.item_id = scored.item_id
"""

EVALUATION_FRAME_SQL = f"""
WITH {_SCORED}
SELECT g.ID, g.shop_id, g.item_id, 33 AS date_block_num,
       COALESCE(scored.item_cnt_month, 0.0) AS item_cnt_month, 2015 AS date_year, 9 AS date_month,
       scored.item_price, scored.item_name, scored.item_category_id, scored.item_category_name,
       COALESCE(scored.prediction, 0.0) AS prediction
FROM forecast_grid g LEFT JOIN scored ON g.shop_id = scored.shop_id AND g.item_id = scored.item_id
"""

GRID_RMSE_SQL = f"""
WITH {_SCORED},
f AS (
  SELECT COALESCE(scored.item_cnt_month, 0.0) AS y, COALESCE(scored.prediction, 0.0) AS p,
         scored.shop_id IS NOT NULL AS matched
  FROM forecast_grid g LEFT JOIN scored ON g.shop_id = scored.shop_id AND g.item_id = scored.item_id
)
SELECT sqrt(avg(power(y - p, 2))) AS rmse,
       sqrt(avg(power(y - p, 2)) FILTER (WHERE matched)) AS matched_rmse,
       COUNT(*) AS rows, COUNT(*) FILTER (WHERE matched) AS matched
FROM f
"""

MODEL_INPUTS_SQL = f"""
SELECT shop_id, item_id, date_block_num, date_year, date_month, item_price, item_category_id,
       item_cnt_month AS label
FROM ({BUILD_FEATURES_SQL}) WHERE split = 'train'
"""

DAILY_SALES_CALENDAR_SQL = f"""
WITH {_SALES_WITH_DAY},
cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2000-01-01', DATE '2015-10-31', INTERVAL 1 DAY) t(d)),
per_day AS (
  SELECT day, COUNT(*) AS records, SUM(CASE WHEN item_cnt_day > 0 THEN item_cnt_day ELSE 0.0 END) AS units
  FROM s WHERE day IS NOT NULL GROUP BY day
)
SELECT cal.day,
       CASE WHEN cal.day < DATE '2015-10-01' THEN 'train' ELSE 'val' END AS split,
       CAST(COALESCE(per_day.records, 0) AS BIGINT) AS records,
       COALESCE(per_day.units, 0.0) AS units
FROM cal LEFT JOIN per_day ON cal.day = per_day.day
"""

GRID_MONTH_PANEL_SQL = f"""
WITH f AS ({MONTHLY_FEATURES_SQL}),
pairs AS (SELECT DISTINCT shop_id, item_id FROM forecast_grid),
panel AS (SELECT shop_id, item_id, CAST(m AS INT) AS date_block_num FROM pairs, range(1, 36) r(m))
SELECT p.shop_id, p.item_id, p.date_block_num,
       CAST(2013 + (p.date_block_num - 1) // 12 AS INT) AS date_year,
       CAST((p.date_block_num - 1) % 12 + 1 AS INT) AS date_month,
       CASE WHEN p.date_block_num < 35 THEN coalesce(f0.item_cnt_month, 0) END AS item_cnt_month,
       {", ".join(f"coalesce(f{k}.item_cnt_month, 0) AS lag_{k}" for k in (1, 2, 3, 6, 12))},
       (SELECT arg_max(e.item_price, e.date_block_num) FROM f e
        WHERE e.shop_id = p.shop_id AND e.item_id = p.item_id AND e.date_block_num < p.date_block_num
          AND e.item_price IS NOT NULL) AS last_price,
       i.item_category_id
FROM panel p
{" ".join(
    f"LEFT JOIN f f{k} ON f{k}.shop_id = p.shop_id AND f{k}.item_id = p.item_id AND f{k}.date_block_num = p.date_block_num - {k}"
    for k in (0, 1, 2, 3, 6, 12)
)}
LEFT JOIN ({ITEM_INFO_SQL}) i ON i.item_id = p.item_id
"""
