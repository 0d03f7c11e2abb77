"""DuckDB statements of what the queries return, used as independent checks.

Each constant is a complete SQL statement over the raw collections
registered as views `raw_users`, `raw_products` and `raw_carts`. They are a
second, row-at-a-time-free statement of the same rules, written in another
engine's dialect (RE2 regular expressions, strptime formats), so that the
Spark jobs can be compared with them on small data. They are not used by
the jobs themselves.
"""

from __future__ import annotations

# NaN is tested through its text as well: the engine's isnan() misses NaN
# values that carry an unusual bit pattern.

# White space as Python's str.isspace() defines it, as an RE2 class.
_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NAME = r"(?:[A-Za-z\x{c0}-\x{ff}]|" + _WS + r")+"
_EMAIL = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"
_ISO = r"([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?)?(?:Z|[+-](?:0[0-9]|1[0-8])(?::?[0-5][0-9])?)?"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _cap(x: str) -> str:
    s = _strip(x)
    return f"(upper(left({s}, 1)) || lower(substr({s}, 2)))"


def _name_ok(c: str) -> str:
    return f"({c} IS NOT NULL AND {_strip(c)} <> '' AND length({c}) >= 2 AND regexp_full_match({c}, '{_NAME}'))"


def _money(x: str) -> str:
    return f"TRY_CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))"


def _fits(c: str, n: int) -> str:
    return f"coalesce(length(rtrim({c})) <= {n}, true)"


def _date(x: str) -> str:
    s = _strip(x)
    return f"""(CASE
        WHEN regexp_full_match({s}, '[0-9]{{9,10}}') THEN DATE '1970-01-01' + CAST(floor(CAST({s} AS BIGINT) / 86400) AS INTEGER)
        WHEN regexp_full_match({s}, '{_ISO}') THEN CAST(try_strptime(regexp_extract({s}, '^{_ISO}$', 1), '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match({s}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN CAST(coalesce(try_strptime({s}, '%m-%d-%Y'), try_strptime({s}, '%d-%m-%Y')) AS DATE)
        WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({s}, '%d/%m/%Y') AS DATE)
        WHEN regexp_full_match({s}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN CAST(try_strptime({s}, '%Y/%m/%d') AS DATE)
        WHEN regexp_full_match({s}, '[0-9]{{8}}') THEN CAST(try_strptime({s}, '%Y%m%d') AS DATE)
        WHEN regexp_full_match({s}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}') THEN CAST(coalesce(try_strptime({s}, '%B %d, %Y'), try_strptime({s}, '%b %d, %Y')) AS DATE)
        WHEN regexp_full_match({s}, '[0-9]{{1,2}} [A-Za-z]+ [0-9]{{4}}') THEN CAST(try_strptime({s}, '%d %b %Y') AS DATE)
    END)"""


_USER_REQUIRED = " AND ".join(
    f"{c} IS NOT NULL" for c in ["firstName", "lastName", "username", "email", "password", "city", "state", "country"]
)
_PRODUCT_TEXT = [
    "title", "description", "category", "brand", "sku", "warrantyInformation",
    "shippingInformation", "availabilityStatus", "returnPolicy", "thumbnail",
]
_TRIMMED = ["image", "bloodGroup", "eyeColor", "ip", "macAddress", "university", "userAgent", "role", "cnpj", "city", "state", "country"]

# The whole chain as common table expressions: tagged and clean users,
# products and carts, the dimensions, quarantined lines and the fact.
CHAIN = f"""
u0 AS (SELECT *, address.city AS city, address.state AS state, address.country AS country FROM raw_users),
u1 AS (SELECT *, ({_USER_REQUIRED}) AS req_ok FROM u0),
u_first AS (SELECT min(_seq) AS _seq FROM u1 WHERE req_ok GROUP BY email, username, cpf, cnpj),
u_tagged AS (
  SELECT u1.*, CASE
    WHEN NOT req_ok THEN 'required'
    WHEN f._seq IS NULL THEN 'dedupe'
    WHEN NOT coalesce({_name_ok('firstName')}, false) THEN 'first_name'
    WHEN NOT coalesce({_name_ok('lastName')}, false) THEN 'last_name'
    WHEN NOT coalesce(maidenName IS NULL OR maidenName = '' OR regexp_full_match(maidenName, '{_NAME}'), false) THEN 'maiden_name'
    WHEN NOT coalesce(age BETWEEN 0 AND 120 AND height >= 0 AND NOT (isnan(height) OR CAST(height AS VARCHAR) LIKE '%nan') AND weight >= 0 AND NOT (isnan(weight) OR CAST(weight AS VARCHAR) LIKE '%nan'), false) THEN 'ranges'
    WHEN NOT coalesce(starts_with({_strip('phone')}, '+'), false) THEN 'phone'
    WHEN NOT coalesce(regexp_full_match(lower({_strip('email')}), '{_EMAIL}'), false) THEN 'email'
    WHEN NOT (regexp_full_match({_strip('birthDate')}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
              AND try_strptime({_strip('birthDate')}, '%Y-%m-%d') IS NOT NULL) THEN 'birth_date'
  END AS removed_at
  FROM u1 LEFT JOIN u_first f USING (_seq)
),
clean_users AS (
  SELECT id, {_cap('firstName')} AS firstName, {_cap('lastName')} AS lastName, {_cap('maidenName')} AS maidenName,
    age,
    CASE lower({_strip('gender')}) WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE lower({_strip('gender')}) END AS gender,
    lower({_strip('email')}) AS email, {_strip('phone')} AS phone, lower({_strip('username')}) AS username, password,
    CAST(try_strptime({_strip('birthDate')}, '%Y-%m-%d') AS DATE) AS birthDate, height, weight, cpf,
    {", ".join(f"{_strip(c)} AS {c}" for c in ["cnpj", "city", "state", "country", "image", "bloodGroup", "eyeColor", "ip", "macAddress", "university", "userAgent", "role"])},
    _seq
  FROM u_tagged WHERE removed_at IS NULL
),
p1 AS (SELECT *, (title IS NOT NULL AND price IS NOT NULL AND NOT (isnan(price) OR CAST(price AS VARCHAR) LIKE '%nan')) AS req_ok FROM raw_products),
p_first AS (SELECT min(_seq) AS _seq FROM p1 WHERE req_ok GROUP BY title, sku),
p_tagged AS (
  SELECT p1.*, CASE
    WHEN NOT req_ok THEN 'required'
    WHEN f._seq IS NULL THEN 'dedupe'
    WHEN NOT ({" AND ".join(f"coalesce({_strip(c)} <> '', true)" for c in _PRODUCT_TEXT)}) THEN 'non_blank'
    WHEN NOT coalesce(discountPercentage BETWEEN 0 AND 100 AND NOT (isnan(discountPercentage) OR CAST(discountPercentage AS VARCHAR) LIKE '%nan')
         AND rating BETWEEN 0 AND 5 AND NOT (isnan(rating) OR CAST(rating AS VARCHAR) LIKE '%nan') AND price >= 0 AND stock >= 0
         AND weight >= 0 AND NOT (isnan(weight) OR CAST(weight AS VARCHAR) LIKE '%nan') AND minimumOrderQuantity >= 0, false) THEN 'ranges'
  END AS removed_at
  FROM p1 LEFT JOIN p_first f USING (_seq)
),
clean_products AS (
  SELECT id, title, description, category, brand, sku, price, discountPercentage, rating, stock, weight,
    minimumOrderQuantity, warrantyInformation, shippingInformation, availabilityStatus, returnPolicy, thumbnail, _seq
  FROM p_tagged WHERE removed_at IS NULL
),
raw_lines AS (
  SELECT _seq, id, unnest(products) AS l FROM raw_carts
),
minimums AS (
  SELECT id AS product_id, max(minimumOrderQuantity) AS minimum FROM raw_products
  WHERE minimumOrderQuantity IS NOT NULL GROUP BY id
),
short_carts AS (
  SELECT DISTINCT r._seq, r.id FROM raw_lines r JOIN minimums m ON r.l.id = m.product_id
  WHERE r.l.quantity IS NOT NULL AND r.l.quantity < m.minimum
),
c_tagged AS (
  SELECT c.*, {_date('c.transaction_date')} AS parsed_date,
    CASE
      WHEN s._seq IS NOT NULL THEN 'minimum_quantity'
      WHEN NOT (userId IS NOT NULL AND products IS NOT NULL AND total IS NOT NULL AND NOT (isnan(total) OR CAST(total AS VARCHAR) LIKE '%nan')
                AND discountedTotal IS NOT NULL AND NOT (isnan(discountedTotal) OR CAST(discountedTotal AS VARCHAR) LIKE '%nan')) THEN 'required'
      WHEN NOT coalesce(total >= 0 AND NOT (isnan(total) OR CAST(total AS VARCHAR) LIKE '%nan') AND totalProducts >= 0 AND totalQuantity >= 0, false) THEN 'ranges'
      WHEN {_date('c.transaction_date')} IS NULL THEN 'transaction_date'
    END AS removed_at
  FROM raw_carts c LEFT JOIN short_carts s USING (_seq)
),
clean_carts AS (
  SELECT id, userId, products, total, discountedTotal, totalProducts, totalQuantity,
    parsed_date AS transaction_date, _ingested_at, _seq
  FROM c_tagged WHERE removed_at IS NULL
),
conforming_users AS (
  SELECT * FROM clean_users WHERE {" AND ".join(_fits(c, 20) for c in ["firstName", "lastName", "gender", "city", "state", "country"])}
),
dim_users AS (
  SELECT CAST(id AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, CAST(age AS INTEGER) AS age,
    gender, city, state, country
  FROM conforming_users WHERE _seq IN (SELECT min(_seq) FROM conforming_users WHERE id IS NOT NULL GROUP BY id)
),
conforming_products AS (
  SELECT * FROM clean_products WHERE {_fits('title', 50)} AND {_fits('brand', 20)} AND {_money('price')} IS NOT NULL
),
dim_products AS (
  SELECT CAST(id AS INTEGER) AS product_id, title, {_money('price')} AS price, rating, brand
  FROM conforming_products WHERE _seq IN (SELECT min(_seq) FROM conforming_products WHERE id IS NOT NULL GROUP BY id)
),
dim_time AS (
  SELECT CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS time_id, date,
    CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
  FROM (SELECT DISTINCT transaction_date AS date FROM clean_carts)
),
cart_lines AS (
  SELECT _seq AS cart_seq, id AS cart_id, userId AS user_id, transaction_date AS date,
    unnest(products) AS l, unnest(range(0, len(products))) AS line_no
  FROM clean_carts
),
tagged_lines AS (
  SELECT cart_seq, CAST(line_no AS INTEGER) AS line_no, cart_id, user_id, date, l.id AS product_id,
    l.price AS price, l.quantity AS quantity,
    CASE
      WHEN user_id IS NULL OR user_id NOT IN (SELECT user_id FROM dim_users WHERE user_id IS NOT NULL) THEN 'unknown_user'
      WHEN l.id IS NULL OR l.id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL) THEN 'unknown_product'
      WHEN l.quantity IS NULL THEN 'null_quantity'
      WHEN l.price IS NOT NULL AND {_money('l.price')} IS NULL THEN 'price_out_of_range'
    END AS reason
  FROM cart_lines
),
rejected_lines AS (
  SELECT cart_seq, line_no, cart_id, user_id, product_id, reason FROM tagged_lines WHERE reason IS NOT NULL
  UNION ALL
  SELECT _seq, NULL, id, userId, NULL, 'no_lines' FROM clean_carts WHERE len(products) = 0
),
ranked_sales AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, product_id, date ORDER BY cart_seq, line_no) AS rn
  FROM tagged_lines WHERE reason IS NULL
),
fact AS (
  SELECT CAST(user_id AS INTEGER) AS user_id, CAST(product_id AS INTEGER) AS product_id, date,
    coalesce({_money('price')}, CAST(0 AS DECIMAL(10,2))) AS unit_price, CAST(quantity AS INTEGER) AS quantity,
    price IS NULL AS price_defaulted, cart_seq, line_no
  FROM ranked_sales WHERE rn = 1
),
fact_sales AS (
  SELECT f.user_id, f.product_id, t.time_id, f.date, f.unit_price, f.quantity
  FROM fact f JOIN dim_time t USING (date)
)
"""


def _with(select: str) -> str:
    return "WITH " + CHAIN + select


USERS_REQUIRED_SQL = _with("SELECT _seq, id FROM u1 WHERE req_ok")
DEDUPE_USERS_SQL = _with("SELECT _seq, id FROM u1 WHERE _seq IN (SELECT _seq FROM u_first)")
FLATTEN_ADDRESS_SQL = _with("SELECT _seq, id, city, state, country FROM u0")
CLEAN_FIRST_NAME_SQL = _with(f"SELECT _seq, {_cap('firstName')} AS firstName FROM raw_users WHERE {_name_ok('firstName')}")
CLEAN_LAST_NAME_SQL = _with(f"SELECT _seq, {_cap('lastName')} AS lastName FROM raw_users WHERE {_name_ok('lastName')}")
CLEAN_MAIDEN_NAME_SQL = _with(
    f"SELECT _seq, {_cap('maidenName')} AS maidenName FROM raw_users "
    f"WHERE maidenName IS NULL OR maidenName = '' OR regexp_full_match(maidenName, '{_NAME}')"
)
USERS_RANGES_SQL = _with(
    "SELECT _seq, age, height, weight FROM raw_users WHERE coalesce(age BETWEEN 0 AND 120 AND height >= 0 "
    "AND NOT (isnan(height) OR CAST(height AS VARCHAR) LIKE '%nan') AND weight >= 0 AND NOT (isnan(weight) OR CAST(weight AS VARCHAR) LIKE '%nan'), false)"
)
NORMALIZE_GENDER_SQL = _with(
    f"SELECT _seq, CASE lower({_strip('gender')}) WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' "
    f"ELSE lower({_strip('gender')}) END AS gender FROM raw_users"
)
CLEAN_PHONE_SQL = _with(f"SELECT _seq, {_strip('phone')} AS phone FROM raw_users WHERE starts_with({_strip('phone')}, '+')")
CLEAN_USERNAME_SQL = _with(f"SELECT _seq, lower({_strip('username')}) AS username, {_strip('role')} AS role FROM raw_users")
TRIM_OPTIONAL_FIELDS_SQL = _with(
    "SELECT _seq, " + ", ".join(f"{_strip(c)} AS {c}" for c in _TRIMMED) + " FROM u0"
)
CLEAN_EMAIL_SQL = _with(
    f"SELECT _seq, lower({_strip('email')}) AS email FROM raw_users "
    f"WHERE regexp_full_match(lower({_strip('email')}), '{_EMAIL}')"
)
CLEAN_BIRTH_DATE_SQL = _with(
    f"SELECT _seq, CAST(try_strptime({_strip('birthDate')}, '%Y-%m-%d') AS DATE) AS birthDate FROM raw_users "
    f"WHERE regexp_full_match({_strip('birthDate')}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
    f"AND try_strptime({_strip('birthDate')}, '%Y-%m-%d') IS NOT NULL"
)
CLEAN_USERS_SQL = _with("SELECT * FROM clean_users")

PRODUCTS_REQUIRED_SQL = _with("SELECT _seq, id FROM p1 WHERE req_ok")
DEDUPE_PRODUCTS_SQL = _with("SELECT _seq, id FROM p1 WHERE _seq IN (SELECT _seq FROM p_first)")
PRODUCTS_NON_BLANK_SQL = _with(
    "SELECT _seq, id FROM raw_products WHERE " + " AND ".join(f"coalesce({_strip(c)} <> '', true)" for c in _PRODUCT_TEXT)
)
PRODUCTS_RANGES_SQL = _with(
    "SELECT _seq, id FROM raw_products WHERE coalesce(discountPercentage BETWEEN 0 AND 100 AND NOT (isnan(discountPercentage) OR CAST(discountPercentage AS VARCHAR) LIKE '%nan') "
    "AND rating BETWEEN 0 AND 5 AND NOT (isnan(rating) OR CAST(rating AS VARCHAR) LIKE '%nan') AND price >= 0 AND NOT (isnan(price) OR CAST(price AS VARCHAR) LIKE '%nan') AND stock >= 0 "
    "AND weight >= 0 AND NOT (isnan(weight) OR CAST(weight AS VARCHAR) LIKE '%nan') AND minimumOrderQuantity >= 0, false)"
)
CLEAN_PRODUCTS_SQL = _with("SELECT * FROM clean_products")

CARTS_REQUIRED_SQL = _with(
    "SELECT _seq, id FROM raw_carts WHERE userId IS NOT NULL AND products IS NOT NULL AND total IS NOT NULL "
    "AND NOT (isnan(total) OR CAST(total AS VARCHAR) LIKE '%nan') AND discountedTotal IS NOT NULL AND NOT (isnan(discountedTotal) OR CAST(discountedTotal AS VARCHAR) LIKE '%nan')"
)
CARTS_RANGES_SQL = _with(
    "SELECT _seq, id FROM raw_carts WHERE coalesce(total >= 0 AND NOT (isnan(total) OR CAST(total AS VARCHAR) LIKE '%nan') AND totalProducts >= 0 "
    "AND totalQuantity >= 0, false)"
)
NORMALIZE_TRANSACTION_DATE_SQL = _with(
    f"SELECT _seq, {_date('transaction_date')} AS transaction_date FROM raw_carts "
    f"WHERE {_date('transaction_date')} IS NOT NULL"
)
EXPLODE_CART_LINES_SQL = _with(
    "SELECT _seq AS cart_seq, id AS cart_id, userId AS user_id, CAST(line_no AS INTEGER) AS line_no, "
    "l.id AS product_id, l.price AS price, l.quantity AS quantity FROM "
    "(SELECT _seq, id, userId, unnest(products) AS l, unnest(range(0, len(products))) AS line_no FROM raw_carts) "
    "UNION ALL SELECT _seq, id, userId, NULL, NULL, NULL, NULL FROM raw_carts WHERE products IS NULL OR len(products) = 0"
)
BELOW_MINIMUM_CARTS_SQL = _with("SELECT _seq, id FROM short_carts")
ENFORCE_MINIMUM_QUANTITY_SQL = _with("SELECT _seq, id FROM raw_carts WHERE _seq NOT IN (SELECT _seq FROM short_carts WHERE _seq IS NOT NULL)")
CLEAN_CARTS_SQL = _with("SELECT * FROM clean_carts")
CALENDAR_PARTS_SQL = _with(
    "SELECT _seq, transaction_date, CAST(year(transaction_date) AS INTEGER) AS year, "
    "CAST(month(transaction_date) AS INTEGER) AS month, CAST(day(transaction_date) AS INTEGER) AS day FROM clean_carts"
)
CARTS_WITH_USERS_SQL = _with(
    "SELECT c._seq AS cart_seq, c.id AS cart_id, u.id AS user_id, u._seq AS user_seq, u.city, u.state, u.country "
    "FROM clean_carts c LEFT JOIN clean_users u ON c.userId = u.id"
)
PROJECT_SALES_LINES_SQL = _with(
    "SELECT cart_seq, CAST(line_no AS INTEGER) AS line_no, "
    "CASE WHEN user_id IN (SELECT id FROM clean_users) THEN user_id END AS user_id, l.id AS product_id, date, "
    f"CASE WHEN l.price IS NULL THEN CAST(0 AS DECIMAL(10,2)) ELSE {_money('l.price')} END AS unit_price, "
    "l.quantity AS quantity FROM cart_lines"
)
DISTINCT_PROJECTION_SQL = _with(
    "SELECT DISTINCT id AS user_id, firstName AS first_name, lastName AS last_name, age, gender, city, state, country "
    "FROM clean_users"
)
_CONFORM_SELECT = (
    "SELECT 'users' AS entity, _seq AS source_seq, id, CASE "
    + " ".join(f"WHEN NOT {_fits(src, 20)} THEN '{out}'" for out, src in [
        ("first_name", "firstName"), ("last_name", "lastName"), ("gender", "gender"),
        ("city", "city"), ("state", "state"), ("country", "country")])
    + " END AS column_name, 'too_long' AS reason FROM clean_users WHERE NOT ("
    + " AND ".join(_fits(c, 20) for c in ["firstName", "lastName", "gender", "city", "state", "country"])
    + ") UNION ALL SELECT 'products', _seq, id, CASE "
    + f"WHEN NOT {_fits('brand', 20)} THEN 'brand' WHEN NOT {_fits('title', 50)} THEN 'title' ELSE 'price' END, "
    + f"CASE WHEN {_fits('title', 50)} AND {_fits('brand', 20)} THEN 'out_of_range' ELSE 'too_long' END "
    + f"FROM clean_products WHERE NOT ({_fits('title', 50)} AND {_fits('brand', 20)} AND {_money('price')} IS NOT NULL)"
)
CONFORM_TYPES_SQL = _with(_CONFORM_SELECT)

DIM_USERS_SQL = _with("SELECT * FROM dim_users")
DIM_PRODUCTS_SQL = _with("SELECT * FROM dim_products")
DIM_TIME_SQL = _with("SELECT * FROM dim_time")
LOAD_STAR_SQL = _with("SELECT user_id, product_id, date, unit_price, quantity FROM fact")
REJECTED_SALES_LINES_SQL = _with("SELECT * FROM rejected_lines")
DEDUPE_SALES_GRAIN_SQL = _with(
    "SELECT user_id, product_id, date, cart_seq, CAST(line_no AS INTEGER) AS line_no FROM ("
    "SELECT *, row_number() OVER (PARTITION BY user_id, product_id, date ORDER BY cart_seq, line_no) AS rn FROM ("
    "SELECT cart_seq, line_no, user_id, l.id AS product_id, date FROM cart_lines "
    "WHERE user_id IN (SELECT id FROM clean_users))) WHERE rn = 1"
)
REFERENTIAL_CHECK_SQL = _with(
    "SELECT cart_seq, CAST(line_no AS INTEGER) AS line_no, 'user' AS missing FROM cart_lines "
    "WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM dim_users WHERE user_id IS NOT NULL) "
    "UNION ALL SELECT cart_seq, CAST(line_no AS INTEGER), 'product' FROM cart_lines "
    "WHERE l.id IS NULL OR l.id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL) "
    "UNION ALL SELECT cart_seq, CAST(line_no AS INTEGER), 'date' FROM cart_lines "
    "WHERE date IS NULL OR date NOT IN (SELECT date FROM dim_time WHERE date IS NOT NULL) "
    "UNION ALL SELECT _seq, NULL, 'line' FROM clean_carts WHERE len(products) = 0"
)

REVENUE_BY_LOCATION_SQL = _with(
    "SELECT u.city, u.state, u.country, CAST(sum(f.unit_price * f.quantity) AS DECIMAL(31,2)) AS revenue_total "
    "FROM fact_sales f LEFT JOIN dim_users u USING (user_id) GROUP BY u.city, u.state, u.country"
)
REVENUE_BY_PRODUCT_SQL = _with(
    "SELECT p.product_id, p.title, p.brand, CAST(sum(f.unit_price * f.quantity) AS DECIMAL(31,2)) AS revenue "
    "FROM fact_sales f LEFT JOIN dim_products p ON f.product_id = p.product_id GROUP BY p.product_id, p.title, p.brand"
)
REVENUE_BY_BRAND_STATE_SQL = _with(
    "SELECT p.brand, u.state, CAST(sum(f.unit_price * f.quantity) AS DECIMAL(31,2)) AS revenue "
    "FROM fact_sales f LEFT JOIN dim_products p ON f.product_id = p.product_id "
    "LEFT JOIN dim_users u ON f.user_id = u.user_id GROUP BY p.brand, u.state"
)
RATING_SALES_SQL = _with(
    "SELECT p.product_id, p.title, p.brand, p.rating, CAST(sum(f.quantity) AS BIGINT) AS total_units_sold, "
    "CAST(sum(f.unit_price * f.quantity) AS DECIMAL(31,2)) AS revenue_total "
    "FROM fact_sales f LEFT JOIN dim_products p ON f.product_id = p.product_id "
    "GROUP BY p.product_id, p.title, p.brand, p.rating"
)
REVENUE_BY_MONTH_SQL = _with(
    "SELECT ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', "
    "'Outubro', 'Novembro', 'Dezembro'][t.month] AS month, "
    "CAST(sum(f.unit_price * f.quantity) AS DECIMAL(31,2)) AS revenue "
    "FROM fact_sales f LEFT JOIN dim_time t USING (time_id) GROUP BY t.month"
)
BEST_BRAND_PER_STATE_SQL = _with(
    "SELECT state, brand, revenue FROM (SELECT *, max(revenue) OVER (PARTITION BY state) AS best FROM ("
    "SELECT p.brand, u.state, CAST(sum(f.unit_price * f.quantity) AS DECIMAL(31,2)) AS revenue "
    "FROM fact_sales f LEFT JOIN dim_products p ON f.product_id = p.product_id "
    "LEFT JOIN dim_users u ON f.user_id = u.user_id GROUP BY p.brand, u.state)) WHERE revenue = best"
)
TOP_SELLING_PRODUCTS_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS FIRST, product_id NULLS FIRST) AS INTEGER) AS rank, "
    "product_id, title, brand, revenue FROM ("
    "SELECT p.product_id, p.title, p.brand, CAST(sum(f.unit_price * f.quantity) AS DECIMAL(31,2)) AS revenue "
    "FROM fact_sales f LEFT JOIN dim_products p ON f.product_id = p.product_id GROUP BY p.product_id, p.title, p.brand) "
    "ORDER BY rank LIMIT 10"
)
STAR_JOIN_SQL = _with(
    "SELECT f.user_id, p.product_id, f.date, u.city, u.state, u.country, p.title, p.brand, p.rating, "
    "t.year, t.month, f.unit_price, f.quantity, f.unit_price * f.quantity AS amount "
    "FROM fact_sales f LEFT JOIN dim_users u ON f.user_id = u.user_id "
    "LEFT JOIN dim_products p ON f.product_id = p.product_id LEFT JOIN dim_time t ON f.time_id = t.time_id"
)
CLEANING_AUDIT_SQL = _with(
    "SELECT entity, step, CAST(position AS INTEGER) AS position, CAST(removed AS BIGINT) AS removed, "
    "CAST(total - sum(removed) OVER (PARTITION BY entity ORDER BY position) AS BIGINT) AS remaining FROM ("
    "SELECT s.entity, s.step, s.position, CASE WHEN s.position = 0 THEN 0 ELSE coalesce(c.n, 0) END AS removed, "
    "t.total FROM (VALUES "
    + ", ".join(
        f"('{e}', '{s}', {i})"
        for e, steps in [
            ("users", ["extracted", "required", "dedupe", "first_name", "last_name", "maiden_name", "ranges", "phone", "email", "birth_date"]),
            ("products", ["extracted", "required", "dedupe", "non_blank", "ranges"]),
            ("carts", ["extracted", "minimum_quantity", "required", "ranges", "transaction_date"]),
        ]
        for i, s in enumerate(steps)
    )
    + ") AS s(entity, step, position) "
    "LEFT JOIN (SELECT 'users' AS entity, removed_at, count(*) AS n FROM u_tagged GROUP BY ALL "
    "UNION ALL SELECT 'products', removed_at, count(*) FROM p_tagged GROUP BY ALL "
    "UNION ALL SELECT 'carts', removed_at, count(*) FROM c_tagged GROUP BY ALL) c "
    "ON c.entity = s.entity AND c.removed_at = s.step "
    "JOIN (SELECT 'users' AS entity, count(*) AS total FROM raw_users UNION ALL SELECT 'products', count(*) FROM raw_products "
    "UNION ALL SELECT 'carts', count(*) FROM raw_carts) t ON t.entity = s.entity)"
)
QUARANTINE_SUMMARY_SQL = _with(
    "SELECT 'line' AS kind, reason, CAST(count(*) AS BIGINT) AS rows FROM rejected_lines GROUP BY reason "
    "UNION ALL SELECT entity, reason || ':' || column_name, CAST(count(*) AS BIGINT) FROM ("
    + _CONFORM_SELECT
    + ") GROUP BY entity, reason, column_name "
    "UNION ALL SELECT 'users', 'missing:user_id', CAST(count(*) AS BIGINT) FROM conforming_users WHERE id IS NULL HAVING count(*) > 0 "
    "UNION ALL SELECT 'products', 'missing:product_id', CAST(count(*) AS BIGINT) FROM conforming_products WHERE id IS NULL HAVING count(*) > 0"
)

TOP_BRANDS_PER_MONTH_SQL = _with(
    "SELECT year, month, brand, revenue, CAST(rank() OVER (PARTITION BY year, month ORDER BY revenue DESC) AS INTEGER) AS rank FROM ("
    "SELECT t.year, t.month, p.brand, CAST(sum(f.unit_price * f.quantity) AS DECIMAL(31,2)) AS revenue "
    "FROM fact_sales f JOIN dim_time t USING (time_id) LEFT JOIN dim_products p ON f.product_id = p.product_id GROUP BY ALL)"
)
REPEAT_BUYER_RATE_SQL = _with(
    "SELECT year, month, count(*) AS buyers, count(*) FILTER (days > 1) AS repeat_buyers, "
    "count(*) FILTER (days > 1) / count(*) AS repeat_rate FROM ("
    "SELECT t.year, t.month, f.user_id, count(DISTINCT f.time_id) AS days "
    "FROM fact_sales f JOIN dim_time t USING (time_id) GROUP BY ALL) GROUP BY ALL"
)
BUYER_RETENTION_SQL = _with(
    "SELECT cohort, CAST(date_diff('month', cohort, active) AS INTEGER) AS months_later, any_value(size) AS cohort_buyers, "
    "count(*) AS active_buyers, count(*) / any_value(size) AS retention FROM ("
    "SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort) AS size FROM ("
    "SELECT user_id, active, min(active) OVER (PARTITION BY user_id) AS cohort FROM ("
    "SELECT DISTINCT user_id, CAST(date_trunc('month', t.date) AS DATE) AS active "
    "FROM fact_sales f JOIN dim_time t USING (time_id)))) GROUP BY cohort, active"
)
_BASKETS = (
    "(SELECT *, count(*) OVER (PARTITION BY product_id) AS held FROM ("
    "SELECT DISTINCT cart_seq, CAST(product_id AS INTEGER) AS product_id FROM tagged_lines WHERE reason IS NULL))"
)
PRODUCTS_BOUGHT_TOGETHER_SQL = _with(
    "SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS carts, any_value(a.held) AS carts_a, "
    f"any_value(b.held) AS carts_b, count(*) * (SELECT count(DISTINCT cart_seq) FROM {_BASKETS}) / (any_value(a.held) * any_value(b.held)) AS lift "
    f"FROM {_BASKETS} a JOIN {_BASKETS} b ON a.cart_seq = b.cart_seq AND a.product_id < b.product_id GROUP BY a.product_id, b.product_id"
)
LINKED_ACCOUNTS_SQL = (
    "WITH RECURSIVE keys AS (SELECT _seq, f, v FROM ("
    + " UNION ALL ".join(f"SELECT _seq, '{c}' AS f, lower({_strip(c)}) AS v FROM raw_users" for c in ["email", "username", "cpf", "cnpj"])
    + ") WHERE v <> ''), links AS (SELECT DISTINCT a._seq AS a, b._seq AS b FROM keys a JOIN keys b ON a.f = b.f AND a.v = b.v), "
    "reach AS (SELECT _seq AS a, _seq AS b FROM raw_users UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a), "
    "customers AS (SELECT a AS _seq, min(b) AS customer, count(*) AS deliveries FROM reach GROUP BY a) "
    "SELECT u._seq, u.id, c.customer, c.deliveries FROM raw_users u JOIN customers c ON u._seq = c._seq"
)
