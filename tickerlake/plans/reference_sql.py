"""Reference SQL (DuckDB dialect) stating what the named queries return.

These are plain, brute-force statements over the delivered tables registered as views
under their own names: the full symbol-by-date grid, an explicit anti-join of dates
with missing returns, row-by-row drawdown runs. They serve as test oracles for the Spark
plans, which reach the same rows by cheaper routes. Each constant is named for what it
computes; the shared building blocks are common table expressions.
"""

CURATED = """
curated AS (
  SELECT symbol, trade_date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) OR close <= 0 THEN NULL ELSE close END AS close,
         volume, received_at, file_id
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC, file_id DESC) = 1
)"""

CLEAN_SECTOR = """CASE WHEN regexp_replace(sector, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
       ELSE array_to_string(list_transform(string_split(lower(regexp_replace(sector, '^\\s+|\\s+$', '', 'g')), ' '),
                                           lambda w: upper(w[1]) || w[2:]), ' ') END"""

LISTINGS = f"""
listing AS (
  SELECT symbol, company_name, {CLEAN_SECTOR} AS sector, industry, market_cap, exchange, updated_at
  FROM listings
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC) = 1
)"""

ALL_SYMBOLS = "SELECT DISTINCT symbol FROM curated"

TECHNOLOGY_TOP10 = """SELECT symbol FROM (
  SELECT DISTINCT c.symbol, l.market_cap FROM curated c JOIN listing l USING (symbol)
  WHERE lower(l.sector) = 'technology'
  ORDER BY l.market_cap DESC NULLS LAST, c.symbol LIMIT 10)"""


def panel_ctes(universe: str = ALL_SYMBOLS, listings: bool = False) -> str:
    """Curated bars, the filled panel of ``universe`` and its aligned daily returns."""
    head = CURATED + ("," + LISTINGS if listings else "")
    return head + f""",
syms AS ({universe}),
cal AS (SELECT DISTINCT trade_date AS date FROM curated SEMI JOIN syms USING (symbol)),
ndates AS (SELECT count(*) AS n FROM cal),
grid AS (
  SELECT s.symbol, c.date, b.close
  FROM syms s CROSS JOIN cal c
  LEFT JOIN curated b ON b.symbol = s.symbol AND b.trade_date = c.date
),
filled AS (
  SELECT symbol, date,
         last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close
  FROM grid
),
kept AS (SELECT symbol FROM filled GROUP BY symbol HAVING count(close) >= 0.8 * (SELECT n FROM ndates)),
prices AS (SELECT f.symbol, f.date, f.close FROM filled f SEMI JOIN kept USING (symbol)),
rets AS (
  SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close,
         close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret
  FROM prices
),
bad AS (SELECT DISTINCT date FROM rets WHERE ret IS NULL),
aligned AS (SELECT * FROM rets ANTI JOIN bad USING (date)),
dd AS (
  SELECT *,
         close / first_value(prev_close) OVER w AS wealth,
         max(close) OVER w / first_value(prev_close) OVER w AS peak,
         close / max(close) OVER w - 1 AS drawdown
  FROM aligned
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
daily_factor AS (
  SELECT CASE WHEN r > 0.9 THEN 252 WHEN r > 0.15 THEN 52 ELSE 12 END AS f
  FROM (SELECT (SELECT count(DISTINCT date) FROM aligned)::DOUBLE / (SELECT n FROM ndates) AS r)
)"""


PANEL = panel_ctes()

LABELS = PANEL + """,
flagged AS (
  SELECT *, drawdown < 0 AS under,
         CASE WHEN drawdown < 0 AND NOT coalesce(lag(drawdown < 0) OVER (PARTITION BY symbol ORDER BY date), false)
              THEN 1 ELSE 0 END AS start_flag,
         lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date
  FROM dd
),
labels AS (
  SELECT *, CASE WHEN under THEN sum(start_flag) OVER (PARTITION BY symbol ORDER BY date
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 ELSE 0 END::BIGINT AS episode
  FROM flagged
),
episodes AS (
  SELECT symbol, episode, min(date) AS start_date, max(date) AS end_date,
         100 * min(drawdown) AS max_drawdown_pct,
         min(date) FILTER (WHERE drawdown = (SELECT min(l2.drawdown) FROM labels l2
                                             WHERE l2.symbol = labels.symbol AND l2.episode = labels.episode))
           AS max_drawdown_date,
         arg_max_null(next_date, date) AS recovery_date
  FROM labels WHERE episode > 0 GROUP BY symbol, episode
),
episodes_full AS (
  SELECT *, datediff('day', start_date, end_date)::INT AS duration_days,
         datediff('day', end_date, recovery_date)::INT AS recovery_duration_days
  FROM episodes
)"""


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip()


CURATED_BARS_SQL = _with(CURATED, "SELECT * FROM curated")

CURRENT_LISTINGS_SQL = _with(LISTINGS, "SELECT * FROM listing")

LISTED_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM daily_bars"

AVERAGE_VOLUME_SQL = _with(CURATED, """
SELECT symbol, avg(volume) AS avg_volume, count(*) AS n_bars FROM curated GROUP BY symbol""")

TOP_VOLUME_SQL = _with(CURATED, """
SELECT symbol, avg_volume, rank::INT AS rank FROM (
  SELECT symbol, avg(volume) AS avg_volume,
         row_number() OVER (ORDER BY avg(volume) DESC NULLS LAST, symbol) AS rank
  FROM curated GROUP BY symbol) WHERE rank <= 10""")

TOP_MARKET_CAP_SQL = _with(LISTINGS, """
SELECT symbol, market_cap, rank::INT AS rank FROM (
  SELECT l.symbol, l.market_cap, row_number() OVER (ORDER BY l.market_cap DESC NULLS LAST, l.symbol) AS rank
  FROM listing l SEMI JOIN (SELECT DISTINCT symbol FROM daily_bars) t USING (symbol)) WHERE rank <= 10""")

TECHNOLOGY_SYMBOLS_SQL = _with(LISTINGS, """
SELECT DISTINCT b.symbol, l.sector FROM daily_bars b JOIN listing l USING (symbol)
WHERE lower(l.sector) = 'technology'""")

PRICE_GRID_SQL = _with(PANEL, "SELECT symbol, date, close FROM grid")

PRICE_GAPS_SQL = _with(PANEL, """
SELECT g.symbol, min(g.date) AS gap_start, max(g.date) AS gap_end, count(*) AS n_dates, before.close AS last_close, after.close AS next_close
FROM grid g
JOIN (SELECT symbol, date, close, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS until
      FROM grid WHERE close IS NOT NULL) before
  ON g.symbol = before.symbol AND g.date > before.date AND (g.date < before.until OR before.until IS NULL)
LEFT JOIN grid after ON after.symbol = g.symbol AND after.date = before.until
GROUP BY g.symbol, before.date, before.close, after.close""")

LEADERS_BACKTEST_SQL = _with(PANEL + """,
month_closes AS (
  SELECT symbol, month, arg_max(close, date) AS close
  FROM filled JOIN (SELECT last_day(unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))) AS month FROM cal)
    ON date <= month
  WHERE close IS NOT NULL GROUP BY symbol, month
),
months AS (
  SELECT month_end, count(*) FILTER (rank <= 10) AS n_held, avg(next_return) FILTER (rank <= 10) AS leaders_return,
         avg(next_return) AS all_return
  FROM (SELECT later.month AS month_end, later.close / now.close - 1 AS next_return,
               row_number() OVER (PARTITION BY now.month ORDER BY now.close / earlier.close DESC, now.symbol) AS rank
        FROM month_closes now
        JOIN month_closes earlier ON earlier.symbol = now.symbol AND earlier.month = last_day(now.month - INTERVAL 6 MONTH)
        JOIN month_closes later ON later.symbol = now.symbol AND later.month = last_day(now.month + INTERVAL 1 DAY))
  GROUP BY month_end
)""", """
SELECT *, product(1 + leaders_return) OVER (ORDER BY month_end) AS leaders_growth,
       product(1 + all_return) OVER (ORDER BY month_end) AS all_growth
FROM months""")

SYMBOL_COVERAGE_SQL = _with(PANEL, """
SELECT symbol, (SELECT n FROM ndates) AS n_dates, count(close) AS n_priced,
       count(close)::DOUBLE / (SELECT n FROM ndates) AS coverage,
       count(close) >= 0.8 * (SELECT n FROM ndates) AS kept
FROM filled GROUP BY symbol""")

PRICES_SQL = _with(PANEL, "SELECT symbol, date, close FROM prices")

PANEL_DATE_RANGE_SQL = _with(PANEL, "SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS n_dates FROM cal")

DAILY_RETURNS_SQL = _with(PANEL, "SELECT symbol, date, close, ret FROM aligned")

UNALIGNED_DAILY_RETURNS_SQL = _with(PANEL, "SELECT symbol, date, close, ret FROM rets WHERE ret IS NOT NULL")

STATISTICS_SQL = _with(PANEL, """
SELECT symbol, avg(ret) * f AS mean_return, stddev_samp(ret) * sqrt(f) AS volatility,
       CASE WHEN stddev_samp(ret) * sqrt(f) <> 0 THEN avg(ret) * f / (stddev_samp(ret) * sqrt(f)) END AS sharpe_ratio,
       min(drawdown) AS max_drawdown
FROM dd, daily_factor GROUP BY symbol, f""")

UNANNUALIZED_STATISTICS_SQL = _with(PANEL, """
SELECT symbol, avg(ret) AS mean_return, stddev_samp(ret) AS volatility,
       CASE WHEN stddev_samp(ret) <> 0 THEN avg(ret) / stddev_samp(ret) END AS sharpe_ratio,
       min(drawdown) AS max_drawdown
FROM dd GROUP BY symbol""")

TOTAL_RETURN_SQL = _with(PANEL, """
SELECT symbol,
       max(close) FILTER (WHERE date = (SELECT min(date) FROM cal)) AS first_close,
       max(close) FILTER (WHERE date = (SELECT max(date) FROM cal)) AS last_close,
       max(close) FILTER (WHERE date = (SELECT max(date) FROM cal))
         / max(close) FILTER (WHERE date = (SELECT min(date) FROM cal)) - 1 AS total_return
FROM prices GROUP BY symbol""")

REBASED_PRICES_SQL = _with(PANEL, """
SELECT p.symbol, p.date, p.close / f.close * 100 AS price_rebased
FROM prices p JOIN prices f ON f.symbol = p.symbol AND f.date = (SELECT min(date) FROM cal)""")

TOP_TOTAL_RETURN_SQL = _with(PANEL, """
, tr AS (
  SELECT symbol, max(close) FILTER (WHERE date = (SELECT max(date) FROM cal))
                 / max(close) FILTER (WHERE date = (SELECT min(date) FROM cal)) - 1 AS total_return
  FROM prices GROUP BY symbol)
SELECT symbol, rank::INT AS rank, total_return FROM (
  SELECT *, row_number() OVER (ORDER BY total_return DESC NULLS LAST, symbol) AS rank FROM tr) WHERE rank <= 10""".replace(
    "\n, tr AS", ", tr AS", 1))

CUMULATIVE_RETURNS_SQL = _with(PANEL, "SELECT symbol, date, wealth, (wealth - 1) * 100 AS cumulative_return FROM dd")

DRAWDOWN_SERIES_SQL = _with(PANEL, "SELECT symbol, date, wealth, peak, drawdown FROM dd")

DRAWDOWN_LABELS_SQL = _with(LABELS, "SELECT symbol, date, drawdown, episode FROM labels")

DRAWDOWN_EPISODES_SQL = _with(LABELS, """
SELECT symbol, episode, start_date, end_date, max_drawdown_pct, max_drawdown_date, recovery_date,
       duration_days, recovery_duration_days FROM episodes_full""")

LARGEST_DRAWDOWNS_SQL = _with(LABELS, """
SELECT symbol, rank::INT AS rank, start_date, end_date, max_drawdown_pct, max_drawdown_date, recovery_date,
       duration_days, recovery_duration_days
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY max_drawdown_pct, start_date) AS rank
      FROM episodes_full) WHERE rank <= 5""")

DRAWDOWN_MIDPOINTS_SQL = _with(LABELS, """
SELECT symbol, episode, date AS mid_date, wealth AS mid_wealth FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, episode ORDER BY date) - 1 AS i,
         count(*) OVER (PARTITION BY symbol, episode) AS k
  FROM labels WHERE episode > 0) WHERE i = (k - 1) // 2""")

TOP_VOLATILITY_SQL = _with(PANEL, """
SELECT symbol, rank::INT AS rank, volatility FROM (
  SELECT symbol, stddev_samp(ret) AS volatility,
         row_number() OVER (ORDER BY stddev_samp(ret) DESC NULLS LAST, symbol) AS rank
  FROM aligned GROUP BY symbol) WHERE rank <= 6""")

ROLLING_STATISTICS_SQL = _with(PANEL, """
SELECT symbol, date, m * 100 AS rolling_mean, s * 100 * sqrt(252) AS rolling_volatility FROM (
  SELECT symbol, date, avg(ret) OVER w AS m, stddev_samp(ret) OVER w AS s, count(ret) OVER w AS c
  FROM aligned WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
WHERE c = 30""")

NORMAL_FIT_SQL = _with(PANEL, """
SELECT symbol, count(ret) AS n, avg(ret) AS mu, stddev_pop(ret) AS sigma FROM aligned GROUP BY symbol""")

NORMAL_OVERLAY_SQL = _with(PANEL, """
, fit AS (SELECT symbol, count(ret) AS n, avg(ret) AS mu, stddev_pop(ret) AS sigma, min(ret) AS lo, max(ret) AS hi
          FROM aligned GROUP BY symbol HAVING stddev_pop(ret) > 0),
pts AS (SELECT fit.*, i AS point, CASE WHEN i = 99 THEN hi ELSE lo + i * ((hi - lo) / 99) END AS x
        FROM fit, range(100) t(i))
SELECT symbol, point::INT AS point, x, exp(-0.5 * ((x - mu) / sigma) * ((x - mu) / sigma)) / (sigma * sqrt(2 * pi())) AS pdf,
       exp(-0.5 * ((x - mu) / sigma) * ((x - mu) / sigma)) / (sigma * sqrt(2 * pi())) * n * ((hi - lo) / 99) AS scaled_pdf
FROM pts""".replace("\n, fit AS", ", fit AS", 1))

SECTOR_RETURNS_SQL = _with(PANEL + "," + LISTINGS, """
, tr AS (
  SELECT symbol, max(close) FILTER (WHERE date = (SELECT max(date) FROM cal))
                 / max(close) FILTER (WHERE date = (SELECT min(date) FROM cal)) - 1 AS total_return
  FROM prices GROUP BY symbol)
SELECT tr.symbol, l.sector, tr.total_return * 100 AS total_return_pct FROM tr JOIN listing l USING (symbol)""".replace(
    "\n, tr AS", ", tr AS", 1))

SECTOR_PERFORMANCE_SQL = _with(PANEL + "," + LISTINGS, """
, tr AS (
  SELECT symbol, (max(close) FILTER (WHERE date = (SELECT max(date) FROM cal))
                 / max(close) FILTER (WHERE date = (SELECT min(date) FROM cal)) - 1) * 100 AS pct
  FROM prices GROUP BY symbol)
SELECT l.sector, avg(pct) AS mean_pct, stddev_samp(pct) AS std_pct, count(pct) AS n
FROM tr JOIN listing l USING (symbol) WHERE l.sector IS NOT NULL
GROUP BY l.sector HAVING count(pct) >= 5""".replace("\n, tr AS", ", tr AS", 1))

WEEKLY_VOLUME_SQL = _with(CURATED, """
, wk AS (SELECT symbol, CAST(trade_date + (7 - isodow(trade_date)) * INTERVAL 1 DAY AS DATE) AS week_end, volume FROM curated),
sums AS (SELECT symbol, week_end, sum(volume) AS volume FROM wk GROUP BY symbol, week_end),
spans AS (SELECT symbol, min(week_end) AS a, max(week_end) AS b FROM sums GROUP BY symbol),
weeks AS (SELECT symbol, unnest(generate_series(a, b, INTERVAL 7 DAY))::DATE AS week_end FROM spans)
SELECT w.symbol, w.week_end, coalesce(s.volume, 0)::BIGINT AS volume
FROM weeks w LEFT JOIN sums s USING (symbol, week_end)""".replace("\n, wk AS", ", wk AS", 1))

QUARANTINE_SQL = _with(CURATED, """
, bad AS (
  SELECT DISTINCT symbol, trade_date, file_id, close, received_at,
         CASE WHEN close IS NULL THEN 'null' WHEN isnan(close) THEN 'nan' ELSE 'non_positive' END AS reason
  FROM daily_bars WHERE close IS NULL OR isnan(close) OR close <= 0)
SELECT b.symbol, b.trade_date, b.file_id, b.close, b.reason,
       (c.received_at > b.received_at OR (c.received_at = b.received_at AND c.file_id > b.file_id)) AS superseded
FROM bad b JOIN curated c USING (symbol, trade_date)""".replace("\n, bad AS", ", bad AS", 1))

CORRECTIONS_SQL = """
WITH v AS (
  SELECT DISTINCT symbol, trade_date, file_id, received_at,
         CASE WHEN isnan(close) OR close <= 0 THEN NULL ELSE close END AS close FROM daily_bars),
o AS (
  SELECT *, row_number() OVER w AS n, lag(close) OVER w AS prev FROM v
  WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY received_at, file_id))
SELECT symbol, trade_date, count(*) AS n_versions,
       sum(CASE WHEN n > 1 AND close IS DISTINCT FROM prev THEN 1 ELSE 0 END)::BIGINT AS n_changes,
       arg_min_null(close, n) AS first_close, arg_max_null(close, n) AS final_close,
       arg_min(file_id, n) AS first_file_id, arg_max(file_id, n) AS final_file_id
FROM o GROUP BY symbol, trade_date HAVING count(*) >= 2"""

FILE_AUDIT_SQL = """
WITH r AS (
  SELECT file_id, count(*) AS received_rows FROM daily_bars GROUP BY file_id),
d AS (
  SELECT file_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM daily_bars) GROUP BY file_id),
l AS (
  SELECT b.file_id, count(*) FILTER (WHERE b.trade_date < f.covers_date) AS late
  FROM daily_bars b JOIN bar_files f USING (file_id) GROUP BY b.file_id),
ids AS (SELECT file_id FROM bar_files UNION SELECT file_id FROM daily_bars)
SELECT ids.file_id, f.kind, f.declared_rows, coalesce(r.received_rows, 0) AS received_rows,
       coalesce(d.distinct_rows, 0) AS distinct_rows,
       coalesce(r.received_rows, 0) - coalesce(d.distinct_rows, 0) AS duplicate_rows,
       CASE WHEN f.covers_date IS NOT NULL THEN coalesce(l.late, 0) END AS late_rows,
       CASE WHEN f.declared_rows IS NOT NULL THEN coalesce(r.received_rows, 0) < f.declared_rows END AS truncated,
       f.file_id IS NULL AS unlisted
FROM ids LEFT JOIN bar_files f USING (file_id) LEFT JOIN r USING (file_id) LEFT JOIN d USING (file_id)
LEFT JOIN l USING (file_id)"""

LISTINGS_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT ON (symbol, updated_at) * FROM listings)
SELECT symbol, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY symbol ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY symbol ORDER BY updated_at) IS NULL AS is_current,
       company_name, {CLEAN_SECTOR} AS sector, industry, market_cap, exchange
FROM v"""

CURRENT_MODELS_SQL = """
SELECT symbol, model_id, model_type, trained_at, metrics.mse AS mse, metrics.rmse AS rmse
FROM model_registry WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trained_at DESC, model_id DESC) = 1"""

WATCHLIST_ENTRIES = """
entries AS (
  SELECT DISTINCT watchlist_id, position, symbol AS symbol_raw,
         CASE WHEN regexp_replace(symbol, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
              ELSE upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) END AS symbol
  FROM watchlists)"""

WATCHLIST_RESOLUTION_SQL = _with(WATCHLIST_ENTRIES, """
SELECT watchlist_id, position, symbol_raw, symbol,
       CASE WHEN symbol IS NULL THEN 'empty'
            WHEN symbol NOT IN (SELECT DISTINCT symbol FROM daily_bars) THEN 'unknown' ELSE 'ok' END AS status
FROM entries""")

WATCHLIST_STATISTICS_SQL = _with(PANEL + "," + WATCHLIST_ENTRIES, """
, stats AS (
  SELECT symbol, avg(ret) * f AS mean_return, stddev_samp(ret) * sqrt(f) AS volatility,
         CASE WHEN stddev_samp(ret) * sqrt(f) <> 0 THEN avg(ret) * f / (stddev_samp(ret) * sqrt(f)) END AS sharpe_ratio,
         min(drawdown) AS max_drawdown
  FROM dd, daily_factor GROUP BY symbol, f)
SELECT e.watchlist_id, e.symbol, min(e.position)::INT AS position, s.mean_return, s.volatility, s.sharpe_ratio,
       s.max_drawdown
FROM entries e JOIN stats s USING (symbol)
GROUP BY e.watchlist_id, e.symbol, s.mean_return, s.volatility, s.sharpe_ratio, s.max_drawdown""".replace(
    "\n, stats AS", ", stats AS", 1))

WATCHLIST_PRICES_SQL = _with(PANEL + "," + WATCHLIST_ENTRIES, """
SELECT DISTINCT e.watchlist_id, p.symbol, p.date, p.close FROM entries e JOIN prices p USING (symbol)""")

CORRELATION_PAIRS_SQL = _with(PANEL, """
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b,
       CASE WHEN stddev_samp(a.ret) > 0 AND stddev_samp(b.ret) > 0 THEN corr(a.ret, b.ret) END AS correlation
FROM aligned a JOIN aligned b ON a.date = b.date AND a.symbol > b.symbol
GROUP BY a.symbol, b.symbol""")

LAGGED_FEATURES_SQL = _with(PANEL, """
, pr AS (SELECT symbol, date, close, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS r,
                row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS i
         FROM prices WHERE close IS NOT NULL)
SELECT symbol, date, list(r) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND 1 PRECEDING) AS features
FROM pr QUALIFY i >= 30""".replace("\n, pr AS", ", pr AS", 1))

FORWARD_RETURN_SQL = _with(PANEL, """
SELECT symbol, date, close, lead(close, 5) OVER (PARTITION BY symbol ORDER BY date) / close - 1 AS target
FROM prices WHERE close IS NOT NULL
QUALIFY lead(close, 5) OVER (PARTITION BY symbol ORDER BY date) IS NOT NULL""")


STATISTICS_BODY = """
SELECT symbol, avg(ret) * f AS mean_return, stddev_samp(ret) * sqrt(f) AS volatility,
       CASE WHEN stddev_samp(ret) * sqrt(f) <> 0 THEN avg(ret) * f / (stddev_samp(ret) * sqrt(f)) END AS sharpe_ratio,
       min(drawdown) AS max_drawdown
FROM dd, daily_factor GROUP BY symbol, f"""

SECTOR_TOP_STATISTICS_SQL = _with(panel_ctes(TECHNOLOGY_TOP10, listings=True), STATISTICS_BODY)


def _period_ctes(period: str) -> str:
    """Period-end closes over every period of the span, filled, with aligned returns."""
    if period == "weekly":
        end = "CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE)"
        spine = "generate_series(min(pe), max(pe), INTERVAL 7 DAY)"
    else:
        end = "last_day(date)"
        spine = "generate_series(date_trunc('month', min(pe)), date_trunc('month', max(pe)), INTERVAL 1 MONTH)"
    to_end = "p" if period == "weekly" else "last_day(p)"
    return PANEL + f""",
pe_rows AS (SELECT symbol, {end} AS pe, date, close FROM prices),
calp AS (SELECT {end} AS pe FROM cal),
spine AS (SELECT CAST({to_end} AS DATE) AS pe FROM (SELECT unnest({spine}) AS p FROM calp)),
pgrid AS (SELECT k.symbol, s.pe FROM kept k CROSS JOIN spine s),
pclose AS (
  SELECT g.symbol, g.pe, arg_max(r.close, r.date) FILTER (WHERE r.close IS NOT NULL) AS close
  FROM pgrid g LEFT JOIN pe_rows r USING (symbol, pe) GROUP BY g.symbol, g.pe),
pfilled AS (
  SELECT symbol, pe, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY pe
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close
  FROM pclose),
prets AS (SELECT symbol, pe, close, close / lag(close) OVER (PARTITION BY symbol ORDER BY pe) - 1 AS ret FROM pfilled),
pbad AS (SELECT DISTINCT pe FROM prets WHERE ret IS NULL),
paligned AS (SELECT * FROM prets ANTI JOIN pbad USING (pe)),
pdd AS (
  SELECT *, close / max(close) OVER (PARTITION BY symbol ORDER BY pe
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown
  FROM paligned),
pfactor AS (
  SELECT CASE WHEN r > 0.9 THEN 252 WHEN r > 0.15 THEN 52 ELSE 12 END AS f
  FROM (SELECT (SELECT count(DISTINCT pe) FROM paligned)::DOUBLE / (SELECT n FROM ndates) AS r))"""


RESAMPLED_WEEKLY_CLOSE_SQL = _with(_period_ctes("weekly"), "SELECT symbol, pe AS week_end, close FROM pclose")
RESAMPLED_MONTHLY_CLOSE_SQL = _with(_period_ctes("monthly"), "SELECT symbol, pe AS month_end, close FROM pclose")
WEEKLY_RETURNS_SQL = _with(_period_ctes("weekly"), "SELECT symbol, pe AS week_end, close, ret FROM paligned")
MONTHLY_RETURNS_SQL = _with(_period_ctes("monthly"), "SELECT symbol, pe AS month_end, close, ret FROM paligned")

_PERIOD_STATISTICS = """
SELECT symbol, avg(ret) * f AS mean_return, stddev_samp(ret) * sqrt(f) AS volatility,
       CASE WHEN stddev_samp(ret) * sqrt(f) <> 0 THEN avg(ret) * f / (stddev_samp(ret) * sqrt(f)) END AS sharpe_ratio,
       min(drawdown) AS max_drawdown, f::INT AS factor
FROM pdd, pfactor GROUP BY symbol, f"""

WEEKLY_STATISTICS_SQL = _with(_period_ctes("weekly"), _PERIOD_STATISTICS)
MONTHLY_STATISTICS_SQL = _with(_period_ctes("monthly"), _PERIOD_STATISTICS)


def _factor_row(period: str) -> str:
    return _with(_period_ctes(period), f"""
SELECT '{period}' AS period, (SELECT count(DISTINCT pe) FROM paligned) AS n_return_dates,
       (SELECT n FROM ndates) AS n_panel_dates,
       (SELECT count(DISTINCT pe) FROM paligned)::DOUBLE / (SELECT n FROM ndates) AS ratio,
       (SELECT f FROM pfactor)::INT AS factor""")


ANNUALIZATION_FACTORS_SQL = "\nUNION ALL\n".join([
    "(" + _with(PANEL, """
SELECT 'daily' AS period, (SELECT count(DISTINCT date) FROM aligned) AS n_return_dates,
       (SELECT n FROM ndates) AS n_panel_dates,
       (SELECT count(DISTINCT date) FROM aligned)::DOUBLE / (SELECT n FROM ndates) AS ratio,
       (SELECT f FROM daily_factor)::INT AS factor""") + ")",
    "(" + _factor_row("weekly") + ")",
    "(" + _factor_row("monthly") + ")",
])

HISTOGRAM = PANEL + """,
st AS (
  SELECT symbol, count(ret) AS n, min(ret) AS lo, max(ret) AS hi,
         quantile_cont(ret, 0.25) AS q1, quantile_cont(ret, 0.75) AS q3
  FROM aligned GROUP BY symbol),
spec AS (
  SELECT *, CASE WHEN hi = lo THEN 1
                 ELSE ceil((hi - lo) / least(greatest(2 * (q3 - q1) * pow(n, -1 / 3), (hi - lo) / (2 * sqrt(n))),
                                             (hi - lo) / (log2(n) + 1)))::INT END AS bins
  FROM st),
spec2 AS (SELECT *, CASE WHEN hi = lo THEN 1.0 ELSE (hi - lo) / bins END AS step FROM spec),
hbins AS (
  SELECT spec2.*, b AS bin,
         CASE WHEN hi = lo THEN lo - 0.5 WHEN b - 1 >= bins THEN hi ELSE lo + (b - 1) * step END AS bin_start,
         CASE WHEN hi = lo THEN lo + 0.5 WHEN b >= bins THEN hi ELSE lo + b * step END AS bin_end
  FROM spec2, LATERAL (SELECT unnest(range(1, bins + 1)) AS b)),
hcounts AS (
  SELECT h.symbol, h.bin, count(a.ret) AS cnt
  FROM hbins h LEFT JOIN aligned a
    ON a.symbol = h.symbol
   AND ((h.hi = h.lo) OR (a.ret >= h.bin_start AND (a.ret < h.bin_end OR h.bin = h.bins)))
  GROUP BY h.symbol, h.bin)"""

RETURN_HISTOGRAM_SQL = _with(HISTOGRAM, """
SELECT h.symbol, h.bin::INT AS bin, h.bin_start, h.bin_end, c.cnt AS count, c.cnt / (h.n * h.step) AS density
FROM hbins h JOIN hcounts c USING (symbol, bin)""")

RETURN_KDE_SQL = _with(HISTOGRAM, """
, kb AS (SELECT symbol, n, lo, hi, step, (SELECT stddev_samp(ret) FROM aligned a WHERE a.symbol = spec2.symbol)
                                     * pow(n, -0.2) AS h FROM spec2),
pts AS (SELECT kb.*, i AS point, CASE WHEN i = 199 THEN hi ELSE lo + i * ((hi - lo) / 199) END AS x
        FROM kb, range(200) t(i) WHERE h > 0)
SELECT p.symbol, p.point::INT AS point, p.x,
       sum(exp(-0.5 * ((p.x - a.ret) / p.h) * ((p.x - a.ret) / p.h))) / (p.n * p.h * sqrt(2 * pi())) AS density,
       sum(exp(-0.5 * ((p.x - a.ret) / p.h) * ((p.x - a.ret) / p.h))) / (p.n * p.h * sqrt(2 * pi())) * p.n * p.step
         AS scaled_density
FROM pts p JOIN aligned a USING (symbol) GROUP BY p.symbol, p.point, p.x, p.n, p.h, p.step""".replace(
    "\n, kb AS", ", kb AS", 1))

CORRELATION_MATRIX_SQL = _with(PANEL, """
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b,
       CASE WHEN stddev_samp(a.ret) > 0 AND stddev_samp(b.ret) > 0
            THEN CASE WHEN a.symbol = b.symbol THEN 1.0 ELSE corr(a.ret, b.ret) END END AS correlation
FROM aligned a JOIN aligned b ON a.date = b.date
GROUP BY a.symbol, b.symbol""")

TRAINING_SAMPLES_SQL = _with(PANEL, """
, pr AS (SELECT symbol, date, close, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS r,
                row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS i
         FROM prices WHERE close IS NOT NULL),
s AS (SELECT symbol, date,
             list(r) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND 1 PRECEDING) AS features,
             lead(close, 5) OVER (PARTITION BY symbol ORDER BY date) / close - 1 AS target, i
      FROM pr),
s2 AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS idx,
              count(*) OVER (PARTITION BY symbol) AS m
       FROM s WHERE i >= 30 AND target IS NOT NULL)
SELECT symbol, date, idx::INT AS index, CASE WHEN idx < floor(0.8 * m) THEN 'train' ELSE 'test' END AS split,
       features, target FROM s2""".replace("\n, pr AS", ", pr AS", 1))

FIRST_SYMBOL_SQL = _with(PANEL, "SELECT symbol, 1 AS rank FROM kept ORDER BY symbol LIMIT 1")

DEFAULT_DRAWDOWN_SYMBOLS_SQL = _with(PANEL, """
SELECT symbol, rank::INT AS rank, avg_volume FROM (
  SELECT symbol, avg(volume) AS avg_volume, row_number() OVER (ORDER BY avg(volume) DESC NULLS LAST, symbol) AS rank
  FROM curated GROUP BY symbol) SEMI JOIN kept USING (symbol) WHERE rank <= 5""")

PRICE_LEADERS_SQL = _with(PANEL, """
, tr AS (
  SELECT symbol, max(close) FILTER (WHERE date = (SELECT max(date) FROM cal))
                 / max(close) FILTER (WHERE date = (SELECT min(date) FROM cal)) - 1 AS total_return,
         max(close) FILTER (WHERE date = (SELECT min(date) FROM cal)) AS first_close
  FROM prices GROUP BY symbol),
top AS (SELECT * FROM tr ORDER BY total_return DESC NULLS LAST, symbol LIMIT 10)
SELECT p.symbol, p.date, p.close / t.first_close * 100 AS price_rebased, t.total_return
FROM prices p JOIN top t USING (symbol)""".replace("\n, tr AS", ", tr AS", 1))

CUMULATIVE_RETURN_LEADERS_SQL = _with(PANEL, """
, fin AS (SELECT symbol, arg_max((wealth - 1) * 100, date) AS final FROM dd GROUP BY symbol),
top AS (SELECT symbol FROM fin ORDER BY final DESC NULLS LAST, symbol LIMIT 10)
SELECT symbol, date, (wealth - 1) * 100 AS cumulative_return FROM dd SEMI JOIN top USING (symbol)""".replace(
    "\n, fin AS", ", fin AS", 1))

DRAWDOWN_REPORT_SQL = _with(LABELS, """
, chosen AS (
  SELECT symbol FROM (
    SELECT symbol, row_number() OVER (ORDER BY avg(volume) DESC NULLS LAST, symbol) AS rank
    FROM curated GROUP BY symbol) SEMI JOIN kept USING (symbol) WHERE rank <= 5)
SELECT symbol, rank::INT AS rank, start_date, end_date, max_drawdown_pct AS max_drawdown, max_drawdown_date,
       recovery_date, duration_days, recovery_duration_days
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY max_drawdown_pct, start_date) AS rank
      FROM episodes_full SEMI JOIN chosen USING (symbol)) WHERE rank <= 5""".replace("\n, chosen AS", ", chosen AS", 1))

LATEST_CLOSE_SQL = _with(CURATED, """
SELECT symbol, trade_date, close, received_at FROM curated WHERE close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1""")

DASHBOARD_SERIES_SQL = _with(PANEL, """
, tr AS (
  SELECT symbol, max(close) FILTER (WHERE date = (SELECT max(date) FROM cal))
                 / max(close) FILTER (WHERE date = (SELECT min(date) FROM cal)) - 1 AS total_return
  FROM prices GROUP BY symbol),
top AS (SELECT symbol FROM tr ORDER BY total_return DESC NULLS LAST, symbol LIMIT 5),
rolling AS (
  SELECT symbol, date, avg(ret) OVER w AS m, stddev_samp(ret) OVER w AS s, count(ret) OVER w AS c
  FROM aligned WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
wk AS (SELECT symbol, CAST(trade_date + (7 - isodow(trade_date)) * INTERVAL 1 DAY AS DATE) AS week_end, volume
       FROM curated SEMI JOIN top USING (symbol)),
sums AS (SELECT symbol, week_end, sum(volume) AS volume FROM wk GROUP BY symbol, week_end),
spans AS (SELECT symbol, min(week_end) AS a, max(week_end) AS b FROM sums GROUP BY symbol),
weeks AS (SELECT symbol, unnest(generate_series(a, b, INTERVAL 7 DAY))::DATE AS week_end FROM spans)
SELECT p.symbol, 'price_rebased' AS metric, p.date, p.close / f.close * 100 AS value
FROM prices p JOIN prices f ON f.symbol = p.symbol AND f.date = (SELECT min(date) FROM cal)
WHERE p.symbol IN (SELECT symbol FROM top)
UNION ALL
SELECT symbol, 'cumulative_return', date, (wealth - 1) * 100 FROM dd WHERE symbol IN (SELECT symbol FROM top)
UNION ALL
SELECT symbol, 'rolling_volatility', date, s * 100 * sqrt(252) FROM rolling
WHERE c = 30 AND symbol IN (SELECT symbol FROM top)
UNION ALL
SELECT symbol, 'rolling_mean', date, m * 100 * 252 FROM rolling WHERE c = 30 AND symbol IN (SELECT symbol FROM top)
UNION ALL
SELECT w.symbol, 'weekly_volume', w.week_end, coalesce(s.volume, 0)::DOUBLE
FROM weeks w LEFT JOIN sums s USING (symbol, week_end)""".replace("\n, tr AS", ", tr AS", 1))

SELECTED_SYMBOLS_SQL = _with(PANEL, """
SELECT symbol, date, close FROM prices
WHERE symbol IN (SELECT symbol FROM kept ORDER BY symbol LIMIT 3) OR symbol = 'NOT-TRADED'""")

DRAWDOWN_CHART_SQL = _with(LABELS, """
, first_symbol AS (SELECT symbol FROM kept ORDER BY symbol LIMIT 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY max_drawdown_pct, start_date) AS rank
  FROM episodes_full SEMI JOIN first_symbol USING (symbol)),
mids AS (
  SELECT symbol, episode, date AS mid_date, wealth AS mid_wealth FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, episode ORDER BY date) - 1 AS i,
           count(*) OVER (PARTITION BY symbol, episode) AS k
    FROM labels WHERE episode > 0) WHERE i = (k - 1) // 2)
SELECT r.symbol, r.rank::INT AS rank, r.start_date, r.end_date, r.max_drawdown_pct, m.mid_date, m.mid_wealth
FROM ranked r JOIN mids m USING (symbol, episode) WHERE r.rank <= 3""".replace("\n, first_symbol AS", ", first_symbol AS", 1))

STANDARDIZED_FEATURES_SQL = TRAINING_SAMPLES_SQL.replace("""SELECT symbol, date, idx::INT AS index, CASE WHEN idx < floor(0.8 * m) THEN 'train' ELSE 'test' END AS split,
       features, target FROM s2""", """, samples AS (
  SELECT symbol, date, idx::INT AS idx, CASE WHEN idx < floor(0.8 * m) THEN 'train' ELSE 'test' END AS split,
         features, target FROM s2),
cells AS (SELECT symbol, date, idx, split, target, generate_subscripts(features, 1) AS j, unnest(features) AS x
          FROM samples),
pos AS (SELECT symbol, j, avg(x) AS mu, stddev_pop(x) AS sd FROM cells WHERE split = 'train' GROUP BY symbol, j)
SELECT c.symbol, c.date, c.idx AS index, c.split,
       list((c.x - p.mu) / CASE WHEN p.sd = 0 THEN 1 ELSE p.sd END ORDER BY c.j) AS features, c.target
FROM cells c JOIN pos p USING (symbol, j)
GROUP BY c.symbol, c.date, c.idx, c.split, c.target""").replace(
    "FROM s WHERE i >= 30 AND target IS NOT NULL)\n,", "FROM s WHERE i >= 30 AND target IS NOT NULL),")

DISTRIBUTION_REPORT_SQL = RETURN_KDE_SQL.replace("""SELECT p.symbol, p.point::INT AS point, p.x,
       sum(exp(-0.5 * ((p.x - a.ret) / p.h) * ((p.x - a.ret) / p.h))) / (p.n * p.h * sqrt(2 * pi())) AS density,
       sum(exp(-0.5 * ((p.x - a.ret) / p.h) * ((p.x - a.ret) / p.h))) / (p.n * p.h * sqrt(2 * pi())) * p.n * p.step
         AS scaled_density
FROM pts p JOIN aligned a USING (symbol) GROUP BY p.symbol, p.point, p.x, p.n, p.h, p.step""", """, top6 AS (
  SELECT symbol FROM aligned GROUP BY symbol ORDER BY stddev_samp(ret) DESC NULLS LAST, symbol LIMIT 6),
fit AS (SELECT symbol, count(ret) AS n, avg(ret) AS mu, stddev_pop(ret) AS sigma, min(ret) AS lo, max(ret) AS hi
        FROM aligned GROUP BY symbol HAVING stddev_pop(ret) > 0),
npts AS (SELECT fit.*, i AS point, CASE WHEN i = 99 THEN hi ELSE lo + i * ((hi - lo) / 99) END AS x
         FROM fit, range(100) t(i))
SELECT h.symbol, 'histogram' AS series, (h.bin - 1)::INT AS point, h.bin_start AS x, c.cnt::DOUBLE AS value
FROM hbins h JOIN hcounts c USING (symbol, bin) WHERE h.symbol IN (SELECT symbol FROM top6)
UNION ALL
SELECT p.symbol, 'kde', p.point::INT, p.x,
       sum(exp(-0.5 * ((p.x - a.ret) / p.h) * ((p.x - a.ret) / p.h))) / (p.n * p.h * sqrt(2 * pi())) * p.n * p.step
FROM pts p JOIN aligned a USING (symbol) WHERE p.symbol IN (SELECT symbol FROM top6)
GROUP BY p.symbol, p.point, p.x, p.n, p.h, p.step
UNION ALL
SELECT symbol, 'normal', point::INT, x,
       exp(-0.5 * ((x - mu) / sigma) * ((x - mu) / sigma)) / (sigma * sqrt(2 * pi())) * n * ((hi - lo) / 99)
FROM npts WHERE symbol IN (SELECT symbol FROM top6)""")
