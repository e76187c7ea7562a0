"""Shared DuckDB common table expressions (CTEs) used to build the jobs' reference queries.

They favour obvious correctness over performance: sales are replayed one at a time, and joins are not optimised.
"""

TAX_YEAR = "BETWEEN DATE '2021-06-30' AND DATE '2022-07-01'"

SALES_BY_DATE = "trade_date, unit_price, contract_note"
SALES_BY_PRICE = "unit_price DESC, trade_date DESC, contract_note"
HIGHEST_COST = "buy_price DESC, buy_date DESC, buy_note DESC"
FIFO = "buy_date, buy_note"
LIFO = "buy_date DESC, buy_note DESC"

EXPORT_FIELDS = """code, company, trade_date, side, quantity, unit_price, trade_value, brokerage_gst, gst,
    contract_note, total_value"""
ALLOCATION_COLUMNS = (
    "account_id, code, sell_note, buy_note, quantity, sell_date, sell_price"
)


def fy(date_expr: str) -> str:
    """Return SQL for the financial year of a date."""
    return f"(year({date_expr}) + (month({date_expr}) >= 7)::INT)::INT"


def cast_money(amount: str) -> str:
    """Return SQL that casts an amount to the decimal type used for monetary results."""
    return f"({amount})::DECIMAL(38,6)"


def total(amount: str) -> str:
    """Return SQL that sums a monetary amount, defaulting to 0 for empty input."""
    return cast_money(f"coalesce(sum({amount}), 0)")


def integer_sum(expr: str) -> str:
    """Return SQL that sums an integer expression, defaulting to 0 for empty input."""
    return f"coalesce(sum({expr}), 0)::BIGINT"


def half(amount: str) -> str:
    """Return SQL that halves an amount, rounding half-up to six decimal places."""
    return cast_money(f"round(({amount})::DECIMAL(36,6) * 0.5, 6)")


def taxable(gain: str, days_held: str) -> str:
    """Return SQL for the taxable gain, halving positive gains on shares held over 364 days."""
    return f"CASE WHEN {gain} > 0 AND {days_held} > 364 THEN {half(gain)} ELSE {cast_money(gain)} END"


def divide_half_up(amount: str, divisor: str) -> str:
    """Return SQL that divides by a positive integer, rounding half-up to six decimal places without floating point."""
    millionths = f"(abs({amount})::DECIMAL(31,6) * 1000000)::HUGEINT"
    return cast_money(
        f"(sign({amount}) * ((2 * {millionths} + {divisor}) // (2 * {divisor}::HUGEINT)))::DECIMAL(31,0) * 0.000001"
    )


LOWEST_TAX = (
    f"{taxable('sell_price - buy_price', 'sell_date - buy_date')}, {HIGHEST_COST}"
)


def sales_and_lots_ctes(
    ledger: str = "trades", prefix: str = "", sale_order: str = SALES_BY_DATE
) -> str:
    """Build the ``<prefix>sales`` and ``<prefix>lots`` CTEs from a ledger."""
    return f"""
{prefix}sales AS (
    SELECT account_id, code, contract_note AS sell_note, trade_date AS sell_date, unit_price AS sell_price,
           abs(quantity) AS sold, brokerage_gst AS sell_brokerage, brokerage_gst + coalesce(gst, 0) AS sell_fee,
           {fy("trade_date")} AS fy, row_number() OVER (PARTITION BY account_id, code ORDER BY {sale_order}) AS turn
    FROM {ledger} WHERE side = 'Sell'),
{prefix}lots AS (
    SELECT account_id, code, contract_note AS buy_note, trade_date AS buy_date, unit_price AS buy_price,
           abs(quantity) AS bought, brokerage_gst AS buy_brokerage, brokerage_gst + coalesce(gst, 0) AS buy_fee,
           abs(quantity) AS opening
    FROM {ledger} WHERE side = 'Buy')"""


def matching_cte(
    name: str = "matches",
    sales: str = "sales",
    lots: str = "lots",
    lot_order: str = HIGHEST_COST,
) -> str:
    """Build the lot-matching CTE ``name``. Each recursive step allocates lots to the next sale of every holding."""
    available_quantity = "CASE WHEN buy_date <= sell_date THEN unused ELSE 0 END"
    return f"""
{name}_steps (account_id, code, turn, buy_note, buy_date, buy_price, unused, quantity) AS (
    SELECT account_id, code, 0::BIGINT, buy_note, buy_date, buy_price, opening::BIGINT, 0::BIGINT FROM {lots}
    UNION ALL
    SELECT account_id, code, turn, buy_note, buy_date, buy_price, unused - taken, taken
    FROM (SELECT s.account_id, s.code, s.turn, buy_note, buy_date, buy_price, unused,
                 least({available_quantity}, greatest(0, sold + {available_quantity} - sum({available_quantity}) OVER (
                     PARTITION BY s.account_id, s.code ORDER BY {lot_order}))) AS taken
          FROM {name}_steps l
          JOIN {sales} s ON s.account_id = l.account_id AND s.code = l.code AND s.turn = l.turn + 1
          WHERE unused > 0)),
{name} AS (
    SELECT *, (sell_date - buy_date)::INT AS days_held, {cast_money("quantity * (sell_price - buy_price)")} AS gain,
           {taxable("gain", "days_held")} AS taxable_gain
    FROM (SELECT account_id, code, turn, buy_note, quantity FROM {name}_steps WHERE quantity > 0)
    JOIN {sales} USING (account_id, code, turn) JOIN {lots} USING (account_id, code, buy_note))"""


def exclude_other_year_sales(ledger: str) -> str:
    """Return a ledger subquery that excludes sales outside the tax year."""
    return f"(FROM {ledger} WHERE side = 'Buy' OR trade_date {TAX_YEAR})"


MATCHES = f"{sales_and_lots_ctes()}, {matching_cte()}"

OPEN_LOTS = f"""
open_lots AS (
    SELECT l.*, l.bought - coalesce(m.consumed, 0) AS remaining
    FROM lots l LEFT JOIN (SELECT account_id, buy_note, {integer_sum("quantity")} AS consumed FROM matches GROUP BY ALL) m
         USING (account_id, buy_note)
    WHERE remaining > 0)"""

SALE_TOTALS = f"""
sale_totals AS (
    SELECT s.account_id, s.code, s.sell_note, s.sell_date, s.sell_price, s.sold, s.fy,
           {integer_sum("m.quantity")} AS matched, {total("m.gain")} AS gain, {total("m.taxable_gain")} AS taxable_gain
    FROM sales s LEFT JOIN matches m USING (account_id, sell_note) GROUP BY ALL)"""

LODGED = "lodged AS (SELECT DISTINCT * FROM lodged_allocations)"

LOTS_AFTER_LODGED = f"""
{LODGED},
lots_after_lodged AS (
    SELECT l.* REPLACE (greatest(0, bought - coalesce(used, 0)) AS opening)
    FROM lots l LEFT JOIN (SELECT account_id, code, buy_note, abs(sum(quantity)) AS used
                           FROM lodged WHERE sell_date < DATE '2021-06-30' GROUP BY ALL)
         USING (account_id, code, buy_note))"""

LINES = f"""
lines AS (
    SELECT account_id, code, sell_note, 'Sell' AS line_type, sell_date AS line_date, sell_note AS contract_note,
           -sold AS quantity, sell_price AS unit_price, {cast_money("-sold * sell_price")} AS amount, 0 AS days_held,
           {cast_money("0")} AS gain, {cast_money("sell_fee")} AS expenses, {cast_money("0")} AS taxable_gain
    FROM sales WHERE sell_date {TAX_YEAR}
    UNION ALL
    SELECT account_id, code, sell_note, 'Buy', buy_date, buy_note, quantity, buy_price, quantity * buy_price, days_held,
           gain, {divide_half_up("buy_fee * quantity", "bought")}, taxable_gain
    FROM matches WHERE sell_date {TAX_YEAR})"""

LINE_TOTALS = f"""
    {integer_sum("if(line_type = 'Sell', quantity, 0)")} AS sell_quantity,
    {integer_sum("if(line_type = 'Buy', quantity, 0)")} AS buy_quantity,
    {integer_sum("quantity")} AS net_quantity, {total("expenses")} AS total_expenses, {total("gain")} AS total_gain,
    {total("taxable_gain")} AS total_taxable_gain"""

LINES_BY_SIDE = f"""
SELECT account_id, code, line_type, {integer_sum("quantity")} AS quantity, {total("amount")} AS amount,
       {total("gain")} AS gain, {total("expenses")} AS expenses, {total("taxable_gain")} AS taxable_gain
FROM lines GROUP BY ALL"""


def number(text: str, data_type: str, pattern: str = r"-?\d+(\.\d+)?") -> str:
    """Return SQL that parses a string as a number, or null unless it matches ``pattern`` and fits ``data_type``."""
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {data_type}) END"


def parse_day_first_date(text: str) -> str:
    """Return SQL that parses a numeric d/m/yyyy date separated by slashes or dashes."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d?[/-]\d\d?[/-]\d\d\d\d')
                     THEN try_strptime(replace({text}, '-', '/'), '%d/%m/%Y')::DATE END"""


WHOLE_NUMBER = r"-?\d+"
DIGITS = r"\d+"
CSV_FIELD = '("(?:[^"]|"")*"|[^",]*),'

EXPORTS = rf"""
export_text AS (
    SELECT l.*, account_id, file_name AS source_file, uploaded_at, date_format,
           (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::INT AS row_index,
           regexp_full_match(line || ',', '(?:{CSV_FIELD}){{11}}') AS well_formed,
           [nullif(trim(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), ' '), '')
            FOR x IN regexp_extract_all(line || ',', '{CSV_FIELD}', 1)] AS f,
           regexp_replace(replace(f[3], '-', '/'), '/(\d\d)$', '/20\1') AS long_date
    FROM export_lines l JOIN export_files USING (file_id)
    WHERE line_no > 1 AND trim(line, ' ') <> ''),
parsed AS (
    SELECT *, f[1] AS code, f[2] AS company,
           CASE WHEN date_format IS NOT NULL
                THEN if(regexp_matches(f[3], '\d\d\d\d'), CASE date_format
                         WHEN '%Y-%m-%d' THEN try_strptime(f[3], '%Y-%m-%d')
                         WHEN '%m/%d/%Y' THEN try_strptime(f[3], '%m/%d/%Y') END, NULL)
                WHEN regexp_full_match(long_date, '\d\d?/\w+/\d\d\d\d')
                THEN try_strptime(long_date, ['%d/%m/%Y', '%d/%b/%Y', '%d/%B/%Y']) END::DATE AS trade_date,
           f[4] AS side, {number("f[5]", "BIGINT", WHOLE_NUMBER)} AS quantity,
           {number("f[6]", "DECIMAL(16,5)")} AS unit_price, {number("f[7]", "DECIMAL(16,5)")} AS trade_value,
           {number("f[8]", "DECIMAL(16,4)")} AS brokerage_gst, {number("f[9]", "DECIMAL(16,4)")} AS gst,
           {number("f[10]", "BIGINT", WHOLE_NUMBER)} AS contract_note,
           {number("f[11]", "DECIMAL(16,5)")} AS total_value,
           CASE WHEN NOT well_formed THEN 'field_count'
                WHEN f[1] || f[3] || f[4] || f[5] || f[6] || f[7] || f[8] || f[10] IS NULL THEN 'missing_value'
                WHEN trade_date IS NULL THEN 'bad_date'
                WHEN list_count(f[5:11]) > list_count([quantity::DOUBLE, unit_price, trade_value, brokerage_gst, gst,
                                                       contract_note, total_value]) THEN 'bad_number'
                WHEN side NOT IN ('Buy', 'Sell') THEN 'bad_side'
                WHEN quantity = 0 THEN 'zero_quantity' END AS reason
    FROM export_text),
accepted AS (FROM parsed WHERE reason IS NULL),
first_versions AS (
    FROM accepted QUALIFY row_number() OVER (PARTITION BY account_id, contract_note ORDER BY file_id, line_no) = 1),
new_trades AS (FROM first_versions ANTI JOIN trades USING (account_id, contract_note)),
appended AS (
    SELECT account_id, {EXPORT_FIELDS}, source_file, false AS is_new FROM trades
    UNION ALL
    SELECT account_id, {EXPORT_FIELDS}, source_file, true FROM new_trades)"""


def holders(code: str, as_of_date: str) -> str:
    """Return SQL that counts the accounts with a positive position in a security at the end of ``as_of_date``."""
    return f"""(SELECT count(*) FROM (
        SELECT 1 FROM trades t WHERE t.code = {code} AND t.trade_date <= {as_of_date} AND t.side IN ('Buy', 'Sell')
        GROUP BY t.account_id HAVING sum(if(t.side = 'Buy', abs(t.quantity), -abs(t.quantity))) > 0))"""
