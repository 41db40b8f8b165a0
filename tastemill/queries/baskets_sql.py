"""DuckDB reference SQL for the ``baskets`` queries."""

from tastemill.queries import common_sql as sql

_FREQUENT_ITEMSET_CTES = f"{sql.BASKETS}, {sql.frequent_itemsets()}"
_FREQUENT_PAIR_CTES = f"{sql.BASKETS}, {sql.frequent_itemsets(max_size=2)}"
_ITEMSET_COLUMNS = """array_to_string(f.itemset, ',') AS itemset,
    len(f.itemset)::INT AS n_products, f.support"""
_SELECT_RULES = "SELECT antecedent, consequent, support, confidence FROM rules"

BASKET_SETS = sql.statement(
    sql.BASKETS,
    """SELECT b AS line_no, coalesce(array_to_string(items, ','), '') AS products,
        len(items)::INT AS n_products
    FROM baskets""",
)

PRUNED_BASKETS = sql.statement(
    sql.BASKETS,
    "flagged AS (SELECT *, count(*) OVER (PARTITION BY item) >= 3 AS stays FROM sales)",
    """SELECT b AS line_no, string_agg(item, ',' ORDER BY item) FILTER (stays) AS products,
        (count(*) FILTER (stays))::INT AS n_products,
        (count(*) FILTER (NOT stays))::INT AS n_removed
    FROM flagged GROUP BY b HAVING bool_or(stays)""",
)

PRODUCT_FREQUENCIES = sql.statement(
    sql.BASKETS,
    "SELECT item AS product, count(*) AS n_baskets, count(*) < 3 AS is_rare FROM sales GROUP BY 1",
)

BASKET_TRIPLES = sql.statement(
    sql.BASKETS,
    """SELECT b AS line_no, x.item || ',' || y.item || ',' || z.item AS itemset
    FROM sales x JOIN sales y USING (b) JOIN sales z USING (b)
    WHERE x.item < y.item AND y.item < z.item""",
)

FREQUENT_ITEMSETS = sql.statement(
    _FREQUENT_ITEMSET_CTES, f"SELECT {_ITEMSET_COLUMNS} FROM frequent f"
)

CLOSED_ITEMSETS = sql.statement(
    _FREQUENT_ITEMSET_CTES,
    sql.RULES,
    f"""SELECT {_ITEMSET_COLUMNS}, count(c.support) = 0 AS is_maximal
    FROM frequent f LEFT JOIN candidates c ON c.lhs = f.itemset
    GROUP BY f.itemset, f.support HAVING count(*) FILTER (c.support = f.support) = 0""",
)

LONG_ITEMSETS = sql.statement(
    sql.BASKETS,
    sql.frequent_itemsets(
        "sales", "(SELECT greatest(3, count(*) / 1000) FROM baskets)", max_size=None
    ),
    f"SELECT {_ITEMSET_COLUMNS} FROM frequent f",
)

ASSOCIATION_RULES = sql.statement(
    _FREQUENT_ITEMSET_CTES,
    sql.RULES,
    "SELECT antecedent, consequent, support, antecedent_support, confidence FROM rules",
)

RULE_LIFT = sql.statement(
    _FREQUENT_ITEMSET_CTES,
    sql.RULES,
    """SELECT antecedent, consequent, rules.support, confidence, f.support AS consequent_support,
        confidence * (SELECT count(DISTINCT b) FROM sales) / f.support AS lift
    FROM rules JOIN frequent f ON f.itemset = rhs""",
)

CATEGORY_RULES = sql.statement(
    sql.BASKETS,
    """categories AS (
        SELECT DISTINCT b, split_part(sales.item, '_', 1) AS item
        FROM sales WHERE instr(sales.item, '_') > 1)""",
    sql.frequent_itemsets("categories"),
    sql.RULES,
    _SELECT_RULES,
)

LIKED_MOVIE_RULES = sql.statement(
    sql.FROM_LOG,
    "liked AS (SELECT u AS b, i AS item FROM r WHERE rating >= 4)",
    sql.frequent_itemsets(
        "liked", "(SELECT greatest(3, count(DISTINCT b) / 200) FROM liked)"
    ),
    sql.RULES,
    _SELECT_RULES,
)

HOLDOUT_CONFIDENCE = sql.statement(
    sql.BASKETS,
    f"""drawn AS (SELECT *, {sql.draw("'42:b:' || b")} < 0.7 AS trains FROM sales)""",
    "training AS (SELECT * FROM drawn WHERE trains)",
    sql.frequent_itemsets("training"),
    sql.RULES,
    """matched AS (
        SELECT itemset FROM (SELECT itemset, unnest(itemset) AS item FROM frequent)
        JOIN drawn USING (item) WHERE NOT trains
        GROUP BY itemset, b HAVING count(*) = len(itemset))""",
    "tested AS (SELECT itemset, count(*) AS n FROM matched GROUP BY ALL)",
    """SELECT antecedent, consequent, support, confidence,
        coalesce(a.n, 0) AS test_antecedent_support, coalesce(whole.n, 0) / a.n AS test_confidence
    FROM rules LEFT JOIN tested a ON a.itemset = lhs
    LEFT JOIN tested whole ON whole.itemset = rules.itemset""",
)

THRESHOLD_SWEEP = sql.statement(
    _FREQUENT_ITEMSET_CTES,
    sql.RULES,
    """grid AS (
        SELECT min_support, unnest([10, 30, 50, 80]) AS min_confidence_pct
        FROM (SELECT unnest([2, 3, 5, 10]) AS min_support))""",
    """SELECT min_support, min_confidence_pct, count(*) FILTER (item = itemset[1]) AS n_rules,
        count(DISTINCT item) AS n_products
    FROM grid LEFT JOIN (SELECT *, unnest(itemset) AS item FROM candidates)
        ON support >= min_support AND 100 * support >= min_confidence_pct * antecedent_support
    GROUP BY ALL""",
)

BOUGHT_TOGETHER = sql.statement(
    _FREQUENT_PAIR_CTES,
    sql.RULES,
    """SELECT antecedent AS product,
        (row_number() OVER (PARTITION BY antecedent ORDER BY support DESC, consequent))::INT
        AS rank, consequent AS partner, support, confidence
    FROM candidates QUALIFY rank <= 10""",
)

BASKET_SUGGESTIONS = sql.statement(
    _FREQUENT_ITEMSET_CTES,
    sql.RULES,
    """suggested AS (
        SELECT b, consequent AS item, max(confidence) AS confidence
        FROM held JOIN rules ON lhs = held.itemset WHERE len(rhs) = 1 GROUP BY ALL)""",
    """SELECT b AS line_no,
        (row_number() OVER (PARTITION BY b ORDER BY confidence DESC, item))::INT AS rank,
        item AS product, confidence
    FROM suggested ANTI JOIN sales USING (b, item) QUALIFY rank <= 3""",
)

PRODUCT_FAMILIES = sql.statement(
    _FREQUENT_PAIR_CTES,
    sql.RULES,
    """links AS (
        SELECT antecedent, consequent FROM rules
        INTERSECT SELECT consequent, antecedent FROM rules)""",
    """reached AS (
        SELECT DISTINCT item AS member, item AS origin FROM kept
        UNION
        SELECT consequent, origin FROM reached JOIN links ON antecedent = member
        WHERE origin < consequent)""",
    """SELECT member AS product, min(origin) AS family,
        count(*) OVER (PARTITION BY min(origin)) AS family_size
    FROM reached GROUP BY member""",
)
