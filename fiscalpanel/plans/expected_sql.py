"""DuckDB statements of what the jobs return, used to test them.

Each ``*_SQL`` constant is one ``WITH ... SELECT`` statement over the input
tables registered as views under their own names. It is written
independently of the Spark plans (range joins on raw rows, per-window
aggregates joined afterwards, self-joins instead of offsets), so agreement
between the two is evidence, not an echo. Run parameters are ``$name``
placeholders filled by :func:`render`.
"""

from __future__ import annotations

import datetime as dt
from string import Template

from fiscalpanel.functions.dates import cutoff_of
from fiscalpanel.params import RunParams


def _prior(e: str, years: int = -1) -> str:
    """SQL for a valid label shifted by ``years``, keeping its prefix."""
    return f"(left({e}, length({e}) - 4) || lpad(CAST(TRY_CAST(right({e}, 4) AS INTEGER) + ({years}) AS VARCHAR), 4, '0'))"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


CAL_COLS = "parent_merchant, label, begin_date, end_date, series, days, report_start_date, report_end_date, report_days"

# -- calendar roll ------------------------------------------------------------

Q = f"""q AS (
  SELECT DISTINCT {CAL_COLS} FROM schedule_time_period
  WHERE regexp_full_match(label, '[1-4]Q[0-9]{{4}}'))"""

CUR_ALL = """cur_all AS (
  SELECT * FROM q WHERE begin_date <= DATE '$cutoff' AND DATE '$cutoff' < end_date)"""

DONE = """done AS (
  SELECT * FROM q WHERE DATE '$cutoff' > begin_date AND DATE '$cutoff' >= end_date)"""

CUR = """cur AS (
  SELECT * FROM cur_all
  QUALIFY row_number() OVER (PARTITION BY parent_merchant ORDER BY report_end_date, label) = 1)"""

NXT = """nxt AS (
  SELECT * FROM q
  WHERE begin_date > DATE '$cutoff'
    AND parent_merchant NOT IN (SELECT parent_merchant FROM cur_all)
  QUALIFY row_number() OVER (PARTITION BY parent_merchant ORDER BY begin_date, label) = 1)"""


def _pre(name: str, src: str, gap: bool) -> str:
    end = "begin_date + 1" if gap else "DATE '$cutoff'"
    days = "1" if gap else "CAST(date_diff('day', begin_date, DATE '$cutoff') + 1 AS INTEGER)"
    return f"""{name} AS (
  SELECT parent_merchant, 'Prelim' || label AS label, begin_date, {end} AS end_date,
         'Prelim' || series AS series, {days} AS days, report_start_date, report_end_date, report_days,
         label AS base, {1 if gap else 0} AS gap
  FROM {src})"""


def _twin(name: str, src: str) -> str:
    return f"""{name} AS (
  SELECT p.parent_merchant, 'Prelim' || q.label AS label, q.begin_date,
         CASE WHEN p.gap = 1 THEN q.begin_date + 1 ELSE q.begin_date + p.days - 1 END AS end_date,
         'Prelim' || q.series AS series, p.days, q.report_start_date, q.report_end_date, q.report_days
  FROM {src} p JOIN q ON q.parent_merchant = p.parent_merchant AND q.label = {_prior('p.base')})"""


CALENDAR_CTES = [
    Q,
    CUR_ALL,
    DONE,
    CUR,
    NXT,
    _pre("pre", "cur", gap=False),
    _pre("pre_gap", "nxt", gap=True),
    _twin("tw", "(SELECT * FROM pre UNION ALL SELECT * FROM pre_gap)"),
    f"""calendar AS (
  SELECT {CAL_COLS} FROM done
  UNION ALL SELECT {CAL_COLS} FROM pre
  UNION ALL SELECT {CAL_COLS} FROM pre_gap
  UNION ALL SELECT {CAL_COLS} FROM tw)""",
]

ROLL_CALENDAR_SQL = _with(*CALENDAR_CTES) + "SELECT * FROM calendar"
WEEKLY_CALENDAR_ROLL_SQL = ROLL_CALENDAR_SQL
COMPLETED_PERIODS_SQL = _with(Q, DONE) + "SELECT * FROM done"
CURRENT_PRELIM_PERIODS_SQL = (
    _with(Q, CUR_ALL, _pre("p", "cur_all", gap=False)) + f"SELECT {CAL_COLS} FROM p"
)
PRIOR_YEAR_PRELIM_TWINS_SQL = (
    _with(Q, CUR_ALL, _pre("p", "cur_all", gap=False), _twin("t", "p")) + f"SELECT {CAL_COLS} FROM t"
)
GAP_PRELIM_PERIODS_SQL = (
    _with(Q, CUR_ALL, NXT, _pre("p", "nxt", gap=True), _twin("t", "p"))
    + f"SELECT {CAL_COLS} FROM p UNION ALL SELECT {CAL_COLS} FROM t"
)
RESOLVE_OVERLAPPING_PRELIMS_SQL = (
    _with(
        Q,
        CUR_ALL,
        CUR,
        _pre(
            "p",
            "(SELECT * FROM cur WHERE parent_merchant IN "
            "(SELECT parent_merchant FROM cur_all GROUP BY 1 HAVING count(*) >= 2))",
            gap=False,
        ),
        _twin("t", "p"),
    )
    + f"SELECT {CAL_COLS} FROM p UNION ALL SELECT {CAL_COLS} FROM t"
)

CALENDAR_CSV_EXPORT_SQL = (
    _with(*CALENDAR_CTES)
    + """, lines AS (
  SELECT 'parent_merchant|label|begin_date|end_date|series|days|report_start_date|report_end_date|report_days' AS line,
         0 AS line_number
  UNION ALL
  SELECT concat_ws('|', parent_merchant, label, strftime(begin_date, '%-m/%-d/%Y'), strftime(end_date, '%-m/%-d/%Y'),
                   coalesce(series, ''), CAST(days AS VARCHAR), strftime(report_start_date, '%-m/%-d/%Y'),
                   strftime(report_end_date, '%-m/%-d/%Y'), CAST(report_days AS VARCHAR)),
         CAST(row_number() OVER (ORDER BY parent_merchant, report_end_date, end_date, label DESC) AS INTEGER)
  FROM calendar)
SELECT CAST(line_number AS INTEGER) AS line_number, line FROM lines"""
)

PARSE_QUARTER_LABELS_SQL = f"""
WITH l AS (SELECT DISTINCT label FROM schedule_time_period WHERE label IS NOT NULL),
v AS (SELECT label, regexp_full_match(label, '(Prelim)?[1-4]Q[0-9]{{4}}') AS ok FROM l)
SELECT label, ok AS is_valid,
       CASE WHEN ok THEN label LIKE 'Prelim%' END AS is_prelim,
       CASE WHEN ok THEN CAST(substr(label, length(label) - 5, 1) AS INTEGER) END AS fiscal_quarter,
       CASE WHEN ok THEN CAST(right(label, 4) AS INTEGER) END AS fiscal_year,
       CASE WHEN ok THEN {_prior('label', -1)} END AS prior_label,
       CASE WHEN ok THEN {_prior('label', 1)} END AS next_label
FROM v"""

EXTRA_WEEK_HISTORY_SQL = f"""
WITH q AS (SELECT DISTINCT parent_merchant, label, report_days FROM schedule_time_period
           WHERE regexp_full_match(label, '[1-4]Q[0-9]{{4}}'))
SELECT DISTINCT a.parent_merchant, a.label, a.report_days, b.report_days AS prior_report_days
FROM q a JOIN q b ON a.parent_merchant = b.parent_merchant AND b.label = {_prior('a.label')}
WHERE a.report_days - b.report_days = 7"""

# -- extra weeks and windows --------------------------------------------------

FLAGS = """ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY parent_merchant ORDER BY end_date DESC, label DESC) AS rk
  FROM calendar c
  WHERE label NOT LIKE 'Prelim%' AND parent_merchant IN (SELECT parent_merchant FROM backtest_options)),
flags AS (
  SELECT a.parent_merchant, a.label, CAST(a.rk AS INTEGER) AS recency_rank, a.report_days,
         b.report_days AS prior_report_days
  FROM ranked a JOIN ranked b ON a.parent_merchant = b.parent_merchant AND b.rk = a.rk + 4
  WHERE a.rk <= 5 AND a.report_days - b.report_days = 7)"""

EWQ = f"""ewq AS (
  SELECT parent_merchant, label FROM flags
  UNION SELECT parent_merchant, {_prior('label')} FROM flags)"""

SHIFTED = f"""shifted AS (
  SELECT b.parent_merchant, b.label, pb.label AS prior_label
  FROM flags f
  JOIN calendar t ON t.parent_merchant = f.parent_merchant AND t.label = f.label
  JOIN calendar b ON b.parent_merchant = f.parent_merchant
       AND b.report_start_date > t.report_end_date AND b.report_start_date < t.report_end_date + 360
       AND b.days >= 14
  JOIN calendar pb ON pb.parent_merchant = b.parent_merchant AND pb.label = {_prior('b.label')}),
shifted_labels AS (
  SELECT parent_merchant, label FROM shifted UNION SELECT parent_merchant, prior_label FROM shifted)"""

EXTRA_CTES = [*CALENDAR_CTES, FLAGS, EWQ, SHIFTED]

_OFFSETS = {
    "extra_week": (0, -7, -7),
    "ratio": (7, 0, 0),
    "lapping": (7, 0, 0),
    "calendar_shift": (7, 7, 7),
    "prelim": (7, 7, 7),
}


def _win(mode: str, name: str = "win") -> str:
    b, e, r = _OFFSETS[mode]
    if mode in ("extra_week", "ratio"):
        sel = "EXISTS (SELECT 1 FROM ewq x WHERE x.parent_merchant = c.parent_merchant AND x.label = c.label)"
    elif mode in ("lapping", "calendar_shift"):
        sel = "EXISTS (SELECT 1 FROM shifted_labels x WHERE x.parent_merchant = c.parent_merchant AND x.label = c.label)"
    else:
        sel = "EXISTS (SELECT 1 FROM flags x WHERE x.parent_merchant = c.parent_merchant AND c.series = 'Prelim' || left(x.label, 2))"
    return f"""{name} AS (
  SELECT c.parent_merchant, c.label, c.series, c.begin_date, c.end_date, c.days, c.report_days, c.report_end_date,
         c.report_days - c.days AS days_left, c.begin_date + ({b}) AS begin_date_adjusted,
         c.end_date + ({e}) AS end_date_adjusted, c.report_end_date + ({r}) AS report_end_date_adjusted,
         c.end_date + ({e}) AS end_date_final
  FROM calendar c
  WHERE {sel} AND c.parent_merchant IN (SELECT parent_merchant FROM flags) AND c.days >= 14)"""


DETECT_EXTRA_WEEKS_SQL = _with(*CALENDAR_CTES, FLAGS) + "SELECT * FROM flags"
EXTRA_WEEK_QUARTERS_SQL = _with(*CALENDAR_CTES, FLAGS, EWQ) + "SELECT * FROM ewq"
SHIFTED_QUARTERS_SQL = _with(*EXTRA_CTES) + "SELECT * FROM shifted_labels"
EXTRA_WEEK_WINDOWS_SQL = _with(*EXTRA_CTES, _win("extra_week")) + "SELECT * FROM win"
RATIO_WINDOWS_SQL = _with(*EXTRA_CTES, _win("ratio")) + "SELECT * FROM win"
LAPPING_WINDOWS_SQL = _with(*EXTRA_CTES, _win("lapping")) + "SELECT * FROM win"
CALENDAR_SHIFT_WINDOWS_SQL = _with(*EXTRA_CTES, _win("calendar_shift")) + "SELECT * FROM win"
PRELIM_SHIFT_WINDOWS_SQL = _with(*EXTRA_CTES, _win("prelim")) + "SELECT * FROM win"

# -- sales --------------------------------------------------------------------

STAGE = """stage AS (
  SELECT replace(o.parent_merchant, '_adjusted', '') AS parent_merchant,
         replace(o.merchant, '_adjusted', '') AS merchant,
         m.tab, m.date, m.cs_amount_all, m.index_blended_amount_all, m.loaded_at
  FROM machine_data_daily m JOIN excel_options o ON m.tab = o.tab
  WHERE replace(o.parent_merchant, '_adjusted', '') IN (SELECT parent_merchant FROM flags))"""

STAGE_DAILY_SALES_SQL = _with(*CALENDAR_CTES, FLAGS, STAGE) + "SELECT * FROM stage"


def _period(measure: str, win: str = "win", name: str = "ps") -> str:
    col = "cs_amount_all" if measure == "cs" else "index_blended_amount_all"
    return f"""{name}_o AS (
  SELECT w.parent_merchant, s.merchant, w.label, SUM(s.{col}) AS amt
  FROM {win} w JOIN stage s ON s.parent_merchant = w.parent_merchant AND s.date BETWEEN w.begin_date AND w.end_date
  GROUP BY ALL),
{name}_a AS (
  SELECT w.parent_merchant, s.merchant, w.label, SUM(s.{col}) AS amt
  FROM {win} w JOIN stage s ON s.parent_merchant = w.parent_merchant
       AND s.date BETWEEN w.begin_date_adjusted AND w.end_date_final
  GROUP BY ALL),
{name} AS (
  SELECT w.parent_merchant, o.merchant, w.label, w.days, w.begin_date, w.end_date, w.begin_date_adjusted,
         w.end_date_final, o.amt AS transaction_amount, a.amt AS transaction_amount_adjusted
  FROM {win} w
  JOIN {name}_o o ON o.parent_merchant = w.parent_merchant AND o.label = w.label
  JOIN {name}_a a ON a.parent_merchant = w.parent_merchant AND a.label = w.label AND a.merchant = o.merchant)"""


def _pairs(src: str = "ps", name: str = "pairs", distinct: bool = False) -> str:
    d = "DISTINCT " if distinct else ""
    return f"""{name} AS (
  SELECT {d}a.parent_merchant, a.merchant, a.days, a.label AS previous_label, a.begin_date AS current_begin_date,
         a.end_date AS current_end_date, a.begin_date_adjusted AS current_begin_date_adjusted,
         a.end_date_final AS current_end_date_final, b.label AS current_label,
         a.transaction_amount AS previous_transaction_amount,
         a.transaction_amount_adjusted AS previous_transaction_amount_adjusted,
         b.transaction_amount AS current_transaction_amount,
         b.transaction_amount_adjusted AS current_transaction_amount_adjusted
  FROM {src} a JOIN {src} b ON a.parent_merchant = b.parent_merchant AND a.merchant = b.merchant
       AND (a.label LIKE 'Prelim%') = (b.label LIKE 'Prelim%')
       AND substr(a.label, length(a.label) - 5, 1) = substr(b.label, length(b.label) - 5, 1)
       AND CAST(right(b.label, 4) AS INTEGER) = CAST(right(a.label, 4) AS INTEGER) + 1)"""


SALES_CTES = [*EXTRA_CTES, STAGE]

PERIOD_SALES_CS_SQL = _with(*SALES_CTES, _win("extra_week"), _period("cs")) + "SELECT * FROM ps"
PERIOD_SALES_INDEX_SQL = _with(*SALES_CTES, _win("extra_week"), _period("index")) + "SELECT * FROM ps"
YOY_PAIRS_CS_SQL = _with(*SALES_CTES, _win("extra_week"), _period("cs"), _pairs()) + "SELECT * FROM pairs"
YOY_PAIRS_INDEX_SQL = (
    _with(*SALES_CTES, _win("extra_week"), _period("index"), _pairs(distinct=True)) + "SELECT * FROM pairs"
)

REPORT_LINE_MAP_SQL = """
SELECT tab, order_id, format_name, format,
       replace(parent_merchant, '_adjusted', '') AS parent_key,
       replace(merchant, '_adjusted', '') AS merchant_key,
       (contains(parent_merchant, '_adjusted') OR contains(merchant, '_adjusted')) AS has_adjusted_name,
       count(*) OVER (PARTITION BY replace(parent_merchant, '_adjusted', ''), replace(merchant, '_adjusted', '')) AS line_count
FROM excel_options"""

# -- denominators ---------------------------------------------------------------

PANEL = """panel AS (
  SELECT * FROM daily_denom
  WHERE blended_denom_filter IS NULL AND source IS NULL AND cobrand_id IN ($panel_ids))"""

DAILY_PANEL_DENOMINATOR_SQL = (
    _with(PANEL)
    + """SELECT optimized_date, SUM(transactions) AS transactions, count(*) AS panel_rows,
       count(DISTINCT cobrand_id) AS cobrands
FROM panel GROUP BY optimized_date"""
)


def _denoms(win: str = "win", name: str = "dn") -> str:
    return f"""{name}_o AS (
  SELECT w.parent_merchant, w.label, SUM(p.transactions) AS amt
  FROM {win} w JOIN panel p ON p.optimized_date BETWEEN w.begin_date AND w.end_date GROUP BY ALL),
{name}_a AS (
  SELECT w.parent_merchant, w.label, SUM(p.transactions) AS amt
  FROM {win} w JOIN panel p ON p.optimized_date BETWEEN w.begin_date_adjusted AND w.end_date_final GROUP BY ALL),
{name} AS (
  SELECT w.parent_merchant, w.label, w.days, o.amt AS unadjusted_denom, a.amt AS adjusted_denom
  FROM {win} w JOIN {name}_o o USING (parent_merchant, label) JOIN {name}_a a USING (parent_merchant, label))"""


def _dpairs(src: str = "dn", name: str = "dpairs") -> str:
    return f"""{name} AS (
  SELECT b.parent_merchant, b.label AS current_label, a.label AS previous_label,
         a.unadjusted_denom AS previous_denom_unadjusted, a.adjusted_denom AS previous_denom_adjusted,
         b.unadjusted_denom AS current_denom_unadjusted, b.adjusted_denom AS current_denom_adjusted,
         b.days AS current_days, a.days AS previous_days
  FROM {src} a JOIN {src} b ON a.parent_merchant = b.parent_merchant
       AND (a.label LIKE 'Prelim%') = (b.label LIKE 'Prelim%')
       AND substr(a.label, length(a.label) - 5, 1) = substr(b.label, length(b.label) - 5, 1)
       AND CAST(right(b.label, 4) AS INTEGER) = CAST(right(a.label, 4) AS INTEGER) + 1)"""


PERIOD_DENOMINATORS_SQL = _with(*EXTRA_CTES, PANEL, _win("extra_week"), _denoms()) + "SELECT * FROM dn"
DENOMINATOR_YOY_PAIRS_SQL = (
    _with(*EXTRA_CTES, PANEL, _win("extra_week"), _denoms(), _dpairs()) + "SELECT * FROM dpairs"
)

# -- reports ------------------------------------------------------------------

PAIR_COLS = (
    "parent_merchant, merchant, days, previous_label, current_begin_date, current_end_date, "
    "current_begin_date_adjusted, current_end_date_final, current_label, previous_transaction_amount, "
    "previous_transaction_amount_adjusted, current_transaction_amount, current_transaction_amount_adjusted"
)
DENOM_COLS = (
    "previous_denom_unadjusted, previous_denom_adjusted, current_denom_unadjusted, current_denom_adjusted, "
    "previous_days, current_days"
)


def _report_filter(mode: str, alias: str) -> str:
    if mode == "calendar_shift":
        return f"{alias}.days <> 98"
    if mode == "lapping":
        return f"{alias}.days = 98"
    if mode == "ratio":
        return (
            f"EXISTS (SELECT 1 FROM quarter_reported r WHERE r.parent_merchant = {alias}.parent_merchant "
            f"AND regexp_full_match(r.quarter, '[1-4]Q[0-9]{{4}}') AND {alias}.current_label = {_prior('r.quarter')})"
        )
    if mode == "prelim":
        return (
            f"EXISTS (SELECT 1 FROM quarter_reported r WHERE r.parent_merchant = {alias}.parent_merchant "
            f"AND regexp_full_match(r.quarter, '[1-4]Q[0-9]{{4}}') "
            f"AND {alias}.previous_label = 'Prelim' || {_prior('r.quarter')})"
        )
    return "true"


def _cs_report(mode: str, name: str, measure: str = "cs") -> list[str]:
    p = f"{name}_ps"
    return [
        _win(mode, f"{name}_w"),
        _period(measure, f"{name}_w", p),
        _pairs(p, f"{name}_pairs"),
        f"""{name} AS (
  SELECT o.order_id, o.format_name, {', '.join('x.' + c for c in PAIR_COLS.split(', '))}, 'cs' AS method_flag
  FROM {name}_pairs x JOIN excel_options o
       ON replace(o.parent_merchant, '_adjusted', '') = x.parent_merchant
       AND replace(o.merchant, '_adjusted', '') = x.merchant
  WHERE {_report_filter(mode, 'x')})""",
    ]


def _index_report(mode: str, name: str) -> list[str]:
    p = f"{name}_ps"
    return [
        _win(mode, f"{name}_w"),
        _period("index", f"{name}_w", p),
        _pairs(p, f"{name}_pairs", distinct=True),
        _denoms(f"{name}_w", f"{name}_dn"),
        _dpairs(f"{name}_dn", f"{name}_dp"),
        f"""{name} AS (
  SELECT o.order_id, o.format_name, {', '.join('x.' + c for c in PAIR_COLS.split(', '))},
         {', '.join('d.' + c for c in DENOM_COLS.split(', '))}, 'index' AS method_flag
  FROM {name}_pairs x
  JOIN excel_options o
       ON replace(o.parent_merchant, '_adjusted', '') = x.parent_merchant
       AND replace(o.merchant, '_adjusted', '') = x.merchant
  JOIN {name}_dp d ON d.parent_merchant = x.parent_merchant AND d.current_label = x.current_label
       AND d.previous_label = x.previous_label
  WHERE {_report_filter(mode, 'x')})""",
    ]


REPORT_BASE = [*SALES_CTES, PANEL]


def _report_sql(mode: str, measure: str) -> str:
    parts = _cs_report(mode, "rep") if measure == "cs" else _index_report(mode, "rep")
    return _with(*REPORT_BASE, *parts) + "SELECT * FROM rep"


EXTRA_WEEK_REPORT_CS_SQL = _report_sql("extra_week", "cs")
CALENDAR_SHIFT_REPORT_CS_SQL = _report_sql("calendar_shift", "cs")
LAPPING_REPORT_CS_SQL = _report_sql("lapping", "cs")
RATIO_REPORT_CS_SQL = _report_sql("ratio", "cs")
PRELIM_REPORT_CS_SQL = _report_sql("prelim", "cs")
EXTRA_WEEK_REPORT_INDEX_SQL = _report_sql("extra_week", "index")
CALENDAR_SHIFT_REPORT_INDEX_SQL = _report_sql("calendar_shift", "index")
LAPPING_REPORT_INDEX_SQL = _report_sql("lapping", "index")
RATIO_REPORT_INDEX_SQL = _report_sql("ratio", "index")
PRELIM_REPORT_INDEX_SQL = _report_sql("prelim", "index")


def _reports(measure: str, *modes: str) -> list[str]:
    out = []
    for mode in modes:
        out += _cs_report(mode, mode) if measure == "cs" else _index_report(mode, mode)
    return out


def _ratios_sql(measure: str) -> str:
    extra = ""
    cond = "b.current_transaction_amount_adjusted > 0"
    if measure == "index":
        extra = """,
       CAST(b.current_denom_unadjusted AS DOUBLE) / CAST(b.current_denom_adjusted AS DOUBLE) AS denom_ratio,
       CAST(b.current_days AS DOUBLE) / CAST(b.previous_days AS DOUBLE) AS day_ratio"""
        cond += " AND b.current_denom_adjusted > 0"
    return (
        _with(*REPORT_BASE, *_reports(measure, "prelim", "ratio"))
        + f"""SELECT a.*,
       CAST(b.current_transaction_amount AS DOUBLE) / CAST(b.current_transaction_amount_adjusted AS DOUBLE)
         AS transaction_amount_ratio{extra}
FROM prelim a JOIN ratio b ON a.format_name = b.format_name AND a.previous_label = 'Prelim' || b.current_label
WHERE {cond}"""
    )


PRELIM_RATIOS_CS_SQL = _ratios_sql("cs")
PRELIM_RATIOS_INDEX_SQL = _ratios_sql("index")


def _merged(measure: str) -> list[str]:
    return [
        *_reports(measure, "calendar_shift", "lapping"),
        f"""merged AS (
  SELECT * FROM calendar_shift
  UNION ALL
  SELECT l.* FROM lapping l
  WHERE EXISTS (SELECT 1 FROM flags f WHERE f.parent_merchant = l.parent_merchant
                AND l.current_label = {_prior('f.label', 1)}))""",
    ]


def _final_sql(measure: str) -> str:
    return (
        _with(*REPORT_BASE, *_merged(measure))
        + """SELECT * FROM merged m
WHERE NOT (m.current_label = '$suppressed_label'
           AND (m.parent_merchant IN (SELECT parent_merchant FROM lapping)
                OR m.parent_merchant IN ($named_parents)))"""
    )


MERGE_LAPPING_ROWS_CS_SQL = _with(*REPORT_BASE, *_merged("cs")) + "SELECT * FROM merged"
MERGE_LAPPING_ROWS_INDEX_SQL = _with(*REPORT_BASE, *_merged("index")) + "SELECT * FROM merged"
CALENDAR_SHIFT_FINAL_CS_SQL = _final_sql("cs")
CALENDAR_SHIFT_FINAL_INDEX_SQL = _final_sql("index")

BLEND_CAPTIVE_SALES_SQL = (
    _with(*REPORT_BASE, *_cs_report("calendar_shift", "v"), *_cs_report("calendar_shift", "s", measure="index"))
    + """SELECT v.order_id, v.format_name, v.current_label,
       v.previous_transaction_amount_adjusted AS pv_previous_adjusted,
       v.current_transaction_amount AS pv_current_adjusted,
       s.previous_transaction_amount AS store_sales_previous_unadjusted,
       s.current_transaction_amount AS store_sales_current_unadjusted,
       v.previous_transaction_amount_adjusted + s.previous_transaction_amount AS panel_sales_prior_blended,
       v.previous_transaction_amount + s.previous_transaction_amount AS panel_sales_prior,
       v.current_transaction_amount + s.current_transaction_amount AS panel_sales_current_blended,
       v.current_transaction_amount + s.current_transaction_amount AS panel_sales_current
FROM v JOIN s ON v.format_name = s.format_name AND v.current_label = s.current_label
WHERE v.format_name IN (SELECT format_name FROM excel_options WHERE format = 'captive')"""
)

PANEL_NORMALIZED_YOY_SQL = (
    _with(*REPORT_BASE, *_index_report("extra_week", "rep"))
    + """, r AS (
  SELECT order_id, previous_label, current_label,
    CASE WHEN previous_denom_unadjusted <> 0 THEN CAST(previous_transaction_amount AS DOUBLE) / CAST(previous_denom_unadjusted AS DOUBLE) END AS previous_per_txn,
    CASE WHEN previous_denom_adjusted <> 0 THEN CAST(previous_transaction_amount_adjusted AS DOUBLE) / CAST(previous_denom_adjusted AS DOUBLE) END AS previous_per_txn_adjusted,
    CASE WHEN current_denom_unadjusted <> 0 THEN CAST(current_transaction_amount AS DOUBLE) / CAST(current_denom_unadjusted AS DOUBLE) END AS current_per_txn,
    CASE WHEN current_denom_adjusted <> 0 THEN CAST(current_transaction_amount_adjusted AS DOUBLE) / CAST(current_denom_adjusted AS DOUBLE) END AS current_per_txn_adjusted
  FROM rep)
SELECT *, CASE WHEN previous_per_txn <> 0 THEN current_per_txn / previous_per_txn - 1 END AS growth,
       CASE WHEN previous_per_txn_adjusted <> 0 THEN current_per_txn_adjusted / previous_per_txn_adjusted - 1 END AS growth_adjusted
FROM r"""
)

POINT_IN_TIME_PERIOD_SALES_SQL = (
    _with(*SALES_CTES, _win("extra_week"), _period("cs"))
    + """SELECT p.parent_merchant, p.merchant, p.label, p.transaction_amount AS amount_final,
       (SELECT SUM(s.cs_amount_all) FROM stage s
        WHERE s.parent_merchant = p.parent_merchant AND s.merchant = p.merchant
          AND s.date BETWEEN p.begin_date AND p.end_date
          AND s.loaded_at <= TIMESTAMPTZ '$load_time') AS amount_as_loaded
FROM ps p"""
)

EXTRA_WEEK_SALES_SHARE_SQL = (
    _with(*CALENDAR_CTES, FLAGS, STAGE)
    + """, per AS (
  SELECT c.parent_merchant, s.merchant, c.label,
         SUM(s.cs_amount_all) AS full_amount,
         SUM(CASE WHEN s.date >= c.end_date - 6 THEN s.cs_amount_all END) AS last_week_amount
  FROM flags f JOIN calendar c ON c.parent_merchant = f.parent_merchant AND c.label = f.label
  JOIN stage s ON s.parent_merchant = c.parent_merchant AND s.date BETWEEN c.begin_date AND c.end_date
  GROUP BY ALL)
SELECT *, CASE WHEN full_amount <> 0 AND last_week_amount IS NOT NULL
               THEN CAST(last_week_amount AS DOUBLE) / CAST(full_amount AS DOUBLE) END AS last_week_share
FROM per"""
)

MAPPED = """mapped AS (
  SELECT replace(o.parent_merchant, '_adjusted', '') AS parent_merchant,
         replace(o.merchant, '_adjusted', '') AS merchant, m.*
  FROM machine_data_daily m JOIN excel_options o ON m.tab = o.tab)"""

FISCAL_WEEK_SALES_SQL = (
    _with(*CALENDAR_CTES, MAPPED)
    + """SELECT c.parent_merchant, m.merchant, c.label,
       CAST(date_diff('day', c.begin_date, m.date) // 7 + 1 AS INTEGER) AS fiscal_week,
       SUM(m.cs_amount_all) AS cs_amount, count(DISTINCT m.date) AS days_with_rows
FROM calendar c JOIN mapped m ON m.parent_merchant = c.parent_merchant AND m.date BETWEEN c.begin_date AND c.end_date
WHERE c.label NOT LIKE 'Prelim%'
GROUP BY ALL"""
)

DATE_TO_FISCAL_PERIOD_SQL = (
    _with(Q, MAPPED)
    + """, d AS (SELECT DISTINCT parent_merchant, date FROM mapped),
hit AS (
  SELECT d.parent_merchant, d.date, q.label, q.begin_date
  FROM d JOIN q ON q.parent_merchant = d.parent_merchant AND d.date BETWEEN q.begin_date AND q.end_date
  QUALIFY row_number() OVER (PARTITION BY d.parent_merchant, d.date ORDER BY q.begin_date, q.label) = 1)
SELECT d.parent_merchant, d.date, h.label,
       CAST(substr(h.label, 1, 1) AS INTEGER) AS fiscal_quarter, CAST(right(h.label, 4) AS INTEGER) AS fiscal_year,
       CAST(date_diff('day', h.begin_date, d.date) + 1 AS INTEGER) AS day_of_period
FROM d LEFT JOIN hit h ON h.parent_merchant = d.parent_merchant AND h.date = d.date"""
)

QUARTER_TO_DATE_YOY_GROWTH_SQL = (
    _with(*CALENDAR_CTES, MAPPED)
    + f""", pr AS (SELECT * FROM calendar WHERE label LIKE 'Prelim%'),
pp AS (
  SELECT c.parent_merchant, c.label AS current_label, p.label AS previous_label, c.days,
         c.begin_date AS cb, c.end_date AS ce, p.begin_date AS pb, p.end_date AS pe
  FROM pr c JOIN pr p ON p.parent_merchant = c.parent_merchant AND p.label = {_prior('c.label')}),
lines AS (
  SELECT order_id, format_name, replace(parent_merchant, '_adjusted', '') AS parent_merchant,
         replace(merchant, '_adjusted', '') AS merchant FROM excel_options),
amt AS (
  SELECT l.order_id, l.format_name, l.parent_merchant, l.merchant, pp.current_label, pp.previous_label, pp.days,
    (SELECT SUM(m.cs_amount_all) FROM mapped m WHERE m.parent_merchant = l.parent_merchant
       AND m.merchant = l.merchant AND m.date BETWEEN pp.cb AND pp.ce) AS current_amount,
    (SELECT SUM(m.cs_amount_all) FROM mapped m WHERE m.parent_merchant = l.parent_merchant
       AND m.merchant = l.merchant AND m.date BETWEEN pp.pb AND pp.pe) AS prior_amount
  FROM lines l JOIN pp ON pp.parent_merchant = l.parent_merchant)
SELECT *, CASE WHEN prior_amount > 0 THEN CAST(current_amount AS DOUBLE) / CAST(prior_amount AS DOUBLE) - 1 END AS growth
FROM amt"""
)

REFRESH_PERIOD_SALES_SQL = (
    _with(*CALENDAR_CTES)
    + """, m AS (
  SELECT replace(o.parent_merchant, '_adjusted', '') AS parent_merchant, replace(o.merchant, '_adjusted', '') AS merchant,
         d.date, d.cs_amount_all, d.loaded_at > TIMESTAMPTZ '$refresh_from' AS is_new
  FROM machine_data_daily d JOIN excel_options o USING (tab) WHERE d.loaded_at <= TIMESTAMPTZ '$refresh_to')
SELECT c.parent_merchant, m.merchant, c.label, count(*) FILTER (WHERE is_new) AS new_rows,
       SUM(cs_amount_all) FILTER (WHERE NOT is_new) AS amount_before, SUM(cs_amount_all) AS amount_after
FROM (SELECT DISTINCT parent_merchant, label, begin_date, end_date FROM calendar) c
JOIN m ON m.parent_merchant = c.parent_merchant AND m.date BETWEEN c.begin_date AND c.end_date
GROUP BY ALL HAVING new_rows > 0"""
)

MONTHLY_SALES_HISTORY_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS row_count,
       count(*) FILTER (WHERE loaded_at > TIMESTAMPTZ '$refresh_from') AS new_rows,
       SUM(cs_amount_all) AS cs_amount, SUM(index_blended_amount_all) AS index_amount
FROM machine_data_daily WHERE tab IN (SELECT tab FROM excel_options) AND loaded_at <= TIMESTAMPTZ '$refresh_to'
GROUP BY 1"""

TO_DATE_GROWTH_CONVERGENCE_SQL = (
    _with(*CALENDAR_CTES)
    + """, d AS (
  SELECT replace(o.parent_merchant, '_adjusted', '') AS parent_merchant, d.date, SUM(d.cs_amount_all) AS cs
  FROM machine_data_daily d JOIN excel_options o USING (tab)
  WHERE replace(o.merchant, '_adjusted', '') = 'all' GROUP BY ALL),
span AS (SELECT parent_merchant, min(date) AS first_day, max(date) AS last_day FROM d GROUP BY 1),
pairs AS (
  SELECT c.parent_merchant, c.label, c.begin_date AS cb, c.end_date AS ce, c.days, p.begin_date AS pb, p.end_date AS pe
  FROM calendar c JOIN calendar p ON p.parent_merchant = c.parent_merchant
   AND p.label = left(c.label, 2) || (CAST(right(c.label, 4) AS INTEGER) - 1)
  JOIN span s ON s.parent_merchant = c.parent_merchant AND s.first_day <= least(c.begin_date, p.begin_date)
   AND s.last_day >= greatest(c.end_date, p.end_date)
  WHERE c.label NOT LIKE 'Prelim%'),
weeks AS (SELECT *, unnest(generate_series(1, days // 7)) AS week FROM pairs),
sums AS (
  SELECT w.parent_merchant, w.label, w.week,
         SUM(d.cs) FILTER (WHERE d.date BETWEEN cb AND cb + CAST(7 * week - 1 AS INTEGER)) AS c1,
         SUM(d.cs) FILTER (WHERE d.date BETWEEN pb AND pb + CAST(7 * week - 1 AS INTEGER)) AS p1,
         SUM(d.cs) FILTER (WHERE d.date BETWEEN cb AND ce) AS c2, SUM(d.cs) FILTER (WHERE d.date BETWEEN pb AND pe) AS p2
  FROM weeks w LEFT JOIN d ON d.parent_merchant = w.parent_merchant AND d.date BETWEEN pb AND greatest(ce, pb + 400)
  GROUP BY ALL),
growths AS (
  SELECT parent_merchant, label, week,
         CASE WHEN p1 > 0 THEN CAST(c1 AS DOUBLE) / CAST(p1 AS DOUBLE) - 1 END AS to_date_growth,
         CASE WHEN p2 > 0 THEN CAST(c2 AS DOUBLE) / CAST(p2 AS DOUBLE) - 1 END AS final_growth
  FROM sums)
SELECT *, to_date_growth - final_growth AS gap FROM growths"""
)

# -- quality ------------------------------------------------------------------

DUPLICATE_DELIVERIES_SQL = """
SELECT tab, date, cs_amount_all, index_blended_amount_all, loaded_at, count(*) AS copies
FROM machine_data_daily GROUP BY ALL HAVING count(*) >= 2"""

TAB_COVERAGE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT tab, date FROM machine_data_daily),
g AS (SELECT tab, date, date_diff('day', lag(date) OVER (PARTITION BY tab ORDER BY date), date) - 1 AS gap FROM d),
s AS (SELECT tab, min(date) AS first_date, max(date) AS last_date, count(*) AS days_with_rows,
             CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap FROM g GROUP BY tab),
r AS (SELECT tab, count(*) AS row_count FROM machine_data_daily GROUP BY tab)
SELECT s.tab, first_date, last_date, days_with_rows,
       date_diff('day', first_date, last_date) + 1 - days_with_rows AS missing_days, longest_gap, row_count
FROM s JOIN r USING (tab)"""

UNMATCHED_KEYS_SQL = """
WITH parents AS (SELECT DISTINCT parent_merchant FROM schedule_time_period)
SELECT 'tab_without_line' AS kind, tab AS key_value, count(*) AS rows FROM machine_data_daily
WHERE tab NOT IN (SELECT tab FROM excel_options) GROUP BY tab
UNION ALL
SELECT 'line_without_calendar', replace(parent_merchant, '_adjusted', ''), count(*) FROM excel_options
WHERE replace(parent_merchant, '_adjusted', '') NOT IN (SELECT parent_merchant FROM parents) GROUP BY 2
UNION ALL
SELECT 'covered_without_calendar', parent_merchant, count(*) FROM backtest_options
WHERE parent_merchant NOT IN (SELECT parent_merchant FROM parents) GROUP BY 2
UNION ALL
SELECT 'reported_without_calendar', parent_merchant, count(*) FROM quarter_reported
WHERE parent_merchant NOT IN (SELECT parent_merchant FROM parents) GROUP BY 2"""

COMPANY_TOTAL_RECONCILIATION_SQL = (
    _with(MAPPED)
    + """, t AS (
  SELECT parent_merchant, CAST(date_trunc('month', date) AS DATE) AS month,
         SUM(cs_amount_all) FILTER (WHERE merchant = 'all') AS total_amount,
         SUM(cs_amount_all) FILTER (WHERE merchant <> 'all') AS brand_amount,
         count(*) FILTER (WHERE merchant = 'all') AS n_total,
         count(*) FILTER (WHERE merchant <> 'all') AS n_brand
  FROM mapped GROUP BY ALL)
SELECT parent_merchant, month, total_amount, brand_amount, total_amount - brand_amount AS difference
FROM t WHERE n_total > 0 AND n_brand > 0"""
)

DAILY_SALES_VALIDATION_SQL = """
WITH n AS (
  SELECT m.*, row_number() OVER (PARTITION BY tab, date, cs_amount_all, index_blended_amount_all, loaded_at) AS copy_no,
         m.tab IN (SELECT tab FROM excel_options) AS mapped
  FROM machine_data_daily m),
r AS (
  SELECT tab, date, cs_amount_all, index_blended_amount_all, loaded_at,
         list_sort(list_filter([
           CASE WHEN NOT mapped THEN 'unmapped_tab' END,
           CASE WHEN cs_amount_all IS NULL THEN 'null_cs' END,
           CASE WHEN index_blended_amount_all IS NULL THEN 'null_index' END,
           CASE WHEN cs_amount_all < 0 THEN 'negative_cs' END,
           CASE WHEN copy_no > 1 THEN 'repeated_row' END,
           CASE WHEN loaded_at > CAST(date + 5 AS TIMESTAMP) AT TIME ZONE 'UTC' THEN 'late_delivery' END], lambda x: x IS NOT NULL)) AS reasons
  FROM n)
SELECT * FROM r WHERE len(reasons) > 0"""

READ_SCHEDULE_VALIDATED_SQL = """
SELECT DISTINCT parent_merchant, label, begin_date, end_date, series, days, report_start_date, report_end_date,
       report_days, CAST(substr(label, 1, 1) AS INTEGER) AS fiscal_quarter, CAST(right(label, 4) AS INTEGER) AS fiscal_year
FROM schedule_time_period
WHERE parent_merchant IS NOT NULL AND parent_merchant <> ''
  AND regexp_full_match(label, '[1-4]Q[0-9]{4}')
  AND begin_date IS NOT NULL AND end_date IS NOT NULL AND days IS NOT NULL
  AND report_start_date IS NOT NULL AND report_end_date IS NOT NULL AND report_days IS NOT NULL
  AND begin_date <= end_date AND days = date_diff('day', begin_date, end_date) + 1
  AND report_start_date <= report_end_date AND report_days = date_diff('day', report_start_date, report_end_date) + 1"""

CALENDAR_VALIDATION_SQL = """
WITH c AS (SELECT parent_merchant, label, begin_date, end_date, series, days, report_start_date, report_end_date,
                  report_days, count(*) AS n FROM schedule_time_period GROUP BY ALL),
s AS (SELECT *, lag(end_date) OVER (PARTITION BY parent_merchant ORDER BY begin_date, label) AS prev_end
      FROM c WHERE regexp_full_match(label, '[1-4]Q[0-9]{4}'))
SELECT parent_merchant, label, 'repeated_row' AS issue FROM c WHERE n > 1
UNION SELECT parent_merchant, label, 'not_quarter_label' FROM c WHERE NOT regexp_full_match(label, '[1-4]Q[0-9]{4}')
UNION SELECT parent_merchant, label, 'null_series' FROM c WHERE series IS NULL
UNION SELECT parent_merchant, label, 'days_mismatch' FROM c
      WHERE days IS DISTINCT FROM date_diff('day', begin_date, end_date) + 1
UNION SELECT parent_merchant, label, 'report_days_mismatch' FROM c
      WHERE report_days IS DISTINCT FROM date_diff('day', report_start_date, report_end_date) + 1
UNION SELECT parent_merchant, label, 'gap_before' FROM s WHERE begin_date > prev_end + 1
UNION SELECT parent_merchant, label, 'overlap' FROM s WHERE begin_date <= prev_end"""

DAILY_SALES_STREAM_INGEST_SQL = """
SELECT tab, date, SUM(cs_amount_all) AS cs_amount, SUM(index_blended_amount_all) AS index_amount,
       count(*) AS deliveries, max(loaded_at) AS last_loaded_at
FROM machine_data_daily GROUP BY tab, date"""

EXPECTED_SQL: dict[str, str] = {
    name.removesuffix("_SQL").lower(): sql
    for name, sql in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(sql, str)
}


def render(sql: str, params: RunParams | None = None) -> str:
    """Fill the ``$name`` placeholders of a statement from run parameters."""
    p = params or RunParams()
    values = {
        "as_of": p.as_of.isoformat(),
        "cutoff": cutoff_of(p.as_of).isoformat(),
        "panel_ids": ", ".join(str(i) for i in p.panel_cobrands),
        "suppressed_label": p.suppressed_label,
        "named_parents": ", ".join("'" + n.replace("'", "''") + "'" for n in p.named_parents),
        "refresh_from": p.refresh_from.astimezone(dt.UTC).strftime("%Y-%m-%d %H:%M:%S+00") if p.refresh_from else "",
        "refresh_to": p.refresh_to.astimezone(dt.UTC).strftime("%Y-%m-%d %H:%M:%S+00"),
        "load_time": p.load_time.astimezone(dt.UTC).strftime("%Y-%m-%d %H:%M:%S+00"),
    }
    return Template(sql).safe_substitute(values)


def expected_sql(name: str, params: RunParams | None = None) -> str | None:
    sql = EXPECTED_SQL.get(name)
    return None if sql is None else render(sql, params)

COVERAGE_FISCAL_CALENDAR_SQL = (
    _with(*CALENDAR_CTES)
    + """SELECT c.*, c.label LIKE 'Prelim%' AS is_prelim,
       CAST(substr(c.label, length(c.label) - 5, 1) AS INTEGER) AS fiscal_quarter,
       CAST(right(c.label, 4) AS INTEGER) AS fiscal_year
FROM calendar c WHERE c.parent_merchant IN (SELECT parent_merchant FROM backtest_options)"""
)

SALES_NORMALIZATION_TABLE_SQL = (
    _with(PANEL)
    + """, p AS (SELECT optimized_date AS date, SUM(transactions) AS panel_transactions FROM panel GROUP BY 1),
d AS (SELECT tab, date, SUM(cs_amount_all) AS cs_amount, SUM(index_blended_amount_all) AS index_amount,
             count(*) AS deliveries FROM machine_data_daily GROUP BY ALL)
SELECT d.*, p.panel_transactions,
       CASE WHEN p.panel_transactions <> 0 THEN CAST(cs_amount AS DOUBLE) / CAST(p.panel_transactions AS DOUBLE) END AS cs_per_txn,
       CASE WHEN p.panel_transactions <> 0 THEN CAST(index_amount AS DOUBLE) / CAST(p.panel_transactions AS DOUBLE) END AS index_per_txn
FROM d LEFT JOIN p USING (date)"""
)

EXPECTED_SQL.update(
    {"coverage_fiscal_calendar": COVERAGE_FISCAL_CALENDAR_SQL, "sales_normalization_table": SALES_NORMALIZATION_TABLE_SQL}
)

EXTRA_WEEK_ADJUSTED_GROWTH_SQL = (
    _with(*REPORT_BASE, *_cs_report("extra_week", "rep"))
    + """, g AS (
  SELECT order_id, format_name, parent_merchant, merchant, previous_label, current_label,
    CASE WHEN previous_transaction_amount > 0
         THEN CAST(current_transaction_amount AS DOUBLE) / CAST(previous_transaction_amount AS DOUBLE) - 1 END AS growth,
    CASE WHEN previous_transaction_amount_adjusted > 0
         THEN CAST(current_transaction_amount_adjusted AS DOUBLE) / CAST(previous_transaction_amount_adjusted AS DOUBLE) - 1
    END AS growth_adjusted
  FROM rep)
SELECT *, growth - growth_adjusted AS extra_week_effect FROM g"""
)

_RUN_OUTPUT_SQL = {
    "detect_extra_weeks": DETECT_EXTRA_WEEKS_SQL,
    "extra_week_quarters": EXTRA_WEEK_QUARTERS_SQL,
    "shifted_quarters": SHIFTED_QUARTERS_SQL,
    "stage_daily_sales": STAGE_DAILY_SALES_SQL,
    "extra_week_report_cs": EXTRA_WEEK_REPORT_CS_SQL,
    "extra_week_report_index": EXTRA_WEEK_REPORT_INDEX_SQL,
    "calendar_shift_final_cs": CALENDAR_SHIFT_FINAL_CS_SQL,
    "calendar_shift_final_index": CALENDAR_SHIFT_FINAL_INDEX_SQL,
    "lapping_report_cs": LAPPING_REPORT_CS_SQL,
    "lapping_report_index": LAPPING_REPORT_INDEX_SQL,
    "ratio_report_cs": RATIO_REPORT_CS_SQL,
    "ratio_report_index": RATIO_REPORT_INDEX_SQL,
    "prelim_report_cs": PRELIM_REPORT_CS_SQL,
    "prelim_report_index": PRELIM_REPORT_INDEX_SQL,
    "prelim_ratios_cs": PRELIM_RATIOS_CS_SQL,
    "prelim_ratios_index": PRELIM_RATIOS_INDEX_SQL,
}

# Row counts of the sixteen outputs of the weekly run (and of a rerun).
ADJUSTED_PANEL_SALES_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS output, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) AS {name}_rows"
    for name, sql in _RUN_OUTPUT_SQL.items()
)
RESTART_ADJUSTED_PANEL_SALES_SQL = ADJUSTED_PANEL_SALES_RUN_SQL

EXPECTED_SQL.update(
    {
        "extra_week_adjusted_growth": EXTRA_WEEK_ADJUSTED_GROWTH_SQL,
        "adjusted_panel_sales_run": ADJUSTED_PANEL_SALES_RUN_SQL,
        "restart_adjusted_panel_sales": RESTART_ADJUSTED_PANEL_SALES_SQL,
    }
)
