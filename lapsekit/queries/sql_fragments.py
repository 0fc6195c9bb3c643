"""Reference SQL (DuckDB dialect) shared by the jobs' reference queries.

Each job that can state its result in plain SQL has a reference query next to
its code; the tests run it with DuckDB over the same Parquet tables, registered
as views under their table names, and compare the results with the Spark job.
The queries are written literally (windows, lags and joins in recipe order),
independently of the fused Spark plans they check.
"""

from __future__ import annotations

from lapsekit.config import NULL_TOKENS

# Null tokens as a SQL list.
TOKENS_SQL = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN {TOKENS_SQL} THEN NULL ELSE {c} END"


def _date(c: str) -> str:
    yy = f"TRY_CAST(split_part({c}, '/', 3) AS INTEGER)"
    return (f"CASE WHEN {c} IS NULL OR {c} IN {TOKENS_SQL} THEN NULL ELSE make_date("
            f"{yy} + CASE WHEN {yy} >= 69 THEN 1900 ELSE 2000 END, "
            f"TRY_CAST(split_part({c}, '/', 2) AS INTEGER), "
            f"TRY_CAST(split_part({c}, '/', 1) AS INTEGER)) END")


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def typed_cte(table: str = "bet_ledger", name: str = "typed") -> str:
    """CTE: the typed ledger of ``table``."""
    return f"""{name} AS (
  SELECT line_no, customer_key,
    {_date('registration_date')} AS registration_date,
    {_tok('year_of_birth')} AS year_of_birth,
    {_tok('gender')} AS gender,
    {_tok('acquisition_channel_id')} AS acquisition_channel_id,
    {_date('transaction_date')} AS transaction_date,
    {_tok('profit_loss')} AS profit_loss,
    {_tok('segment')} AS segment,
    {_nan('bet_nb')} AS bet_nb, {_nan('bet_amount')} AS bet_amount,
    {_nan('deposit_nb')} AS deposit_nb, {_nan('deposit_amount')} AS deposit_amount
  FROM {table})"""


_MODE_COLS = ("registration_date", "year_of_birth", "gender", "acquisition_channel_id",
              "transaction_date", "profit_loss", "segment")
_MEAN_COLS = ("bet_nb", "bet_amount", "deposit_nb", "deposit_amount")


def fills_cte(source: str = "typed", name: str = "fills") -> str:
    """CTE: one row of fill values (most frequent value, ties to the smallest; means)."""
    modes = [f"(SELECT {c} FROM {source} WHERE customer_key IS NOT NULL AND {c} IS NOT NULL "
             f"GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}" for c in _MODE_COLS]
    means = [f"(SELECT avg({c}) FROM {source} WHERE customer_key IS NOT NULL) AS {c}"
             for c in _MEAN_COLS]
    return f"{name} AS (SELECT {', '.join(modes + means)})"


def imputed_cte(source: str = "typed", fills: str = "fills", name: str = "imputed") -> str:
    """CTE: keyed records with every fill applied; ``raw_transaction_date`` keeps the raw date."""
    cols = ", ".join(f"coalesce(t.{c}, f.{c}) AS {c}" for c in (*_MODE_COLS, *_MEAN_COLS))
    return (f"{name} AS (SELECT t.line_no, t.customer_key, {cols}, "
            f"t.transaction_date AS raw_transaction_date FROM {source} t, {fills} f "
            f"WHERE t.customer_key IS NOT NULL)")


def birth_band_sql(c: str, edges=(1900, 1959, 1984, 2001)) -> str:
    y = f"CAST({c} AS INTEGER)"
    return ("CASE " + " ".join(
        f"WHEN {y} > {lo} AND {y} <= {hi} THEN {i}"
        for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]))) + " END")


def tenure_band_sql(c: str, cutoff: str = "2019-04-24", edges=(-100, 365, 730, 1095)) -> str:
    t = f"date_diff('day', {c}, DATE '{cutoff}')"
    return ("CASE " + " ".join(
        f"WHEN {t} > {lo} AND {t} <= {hi} THEN {i}"
        for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]))) + " END")


def levels_cte(source: str = "imputed", cutoff: str = "2019-04-24", edges=(1900, 1959, 1984, 2001)) -> str:
    """CTEs ``birth_levels`` and ``tenure_levels``: observed band -> rank from 0."""
    return f"""birth_levels AS (
  SELECT band, CAST(row_number() OVER (ORDER BY band) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT {birth_band_sql('year_of_birth', edges)} AS band FROM {source}) WHERE band IS NOT NULL),
tenure_levels AS (
  SELECT band, CAST(row_number() OVER (ORDER BY band) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT {tenure_band_sql('registration_date', cutoff)} AS band FROM {source})
  WHERE band IS NOT NULL)"""


FREQUENT_CHANNELS_SQL = "('10', '11', '12', '14', '16', '17', '20')"

LEDGER_ORDER_SQL = "raw_transaction_date IS NULL, raw_transaction_date, line_no"


def features_ctes(table: str = "bet_ledger", as_of: str = "2019-07-23",
                  cutoff: str = "2019-04-24", fit_table: str | None = None) -> str:
    """CTEs up to ``features``: the customer feature table of ``table`` in the literal recipe form.

    ``fit_table`` (default ``table``) is the ledger whose fill values and band codes are used.
    """
    fit = fit_table or table
    year = int(as_of[:4])
    edges = (1900, year - 60, year - 35, year - 18)
    fit_ctes = "" if fit == table else f"{typed_cte(fit, 'fit_typed')},\n"
    fills_src = "typed" if fit == table else "fit_typed"
    level_src = "imputed" if fit == table else "fit_imputed"
    fit_imputed = "" if fit == table else f"{imputed_cte('fit_typed', 'fills', 'fit_imputed')},\n"
    return f"""{typed_cte(table)},
{fit_ctes}{fills_cte(fills_src)},
{imputed_cte()},
{fit_imputed}{levels_cte(level_src, cutoff, edges)},
labels AS (
  SELECT customer_key, CASE WHEN date_diff('day', max(transaction_date), DATE '{as_of}') > 90
    THEN 1 ELSE 0 END AS target
  FROM typed WHERE customer_key IS NOT NULL GROUP BY customer_key),
observed AS (SELECT * FROM imputed WHERE transaction_date <= DATE '{cutoff}'),
ordered AS (
  SELECT *, row_number() OVER w AS pos, count(*) OVER (PARTITION BY customer_key) AS n,
    date_diff('day', lag(transaction_date) OVER w, transaction_date) AS gap
  FROM observed WINDOW w AS (PARTITION BY customer_key ORDER BY {LEDGER_ORDER_SQL})),
firsts AS (SELECT * FROM ordered WHERE pos = 1),
lasts AS (SELECT * FROM ordered WHERE pos = n),
gaps AS (SELECT customer_key, avg(gap) AS mean_gap FROM ordered GROUP BY customer_key),
totals AS (
  SELECT customer_key, sum(bet_nb) AS total_bet_nb, sum(deposit_nb) AS total_deposit_nb,
    coalesce(avg(CASE WHEN bet_nb <> 0 THEN bet_amount END), 0.0) AS mean_bet_amount
  FROM observed GROUP BY customer_key),
features AS (
  SELECT f.customer_key,
    CAST(CASE WHEN f.acquisition_channel_id IN {FREQUENT_CHANNELS_SQL} THEN 1 ELSE 0 END AS INTEGER)
      AS acquisition_channel_id,
    bl.code AS year_of_birth,
    tl.code AS customer_fidelity,
    CAST(date_diff('day', l.transaction_date, DATE '{cutoff}') AS INTEGER) AS ndays_last_transaction,
    CAST(coalesce(g.mean_gap, date_diff('day', l.transaction_date, DATE '{cutoff}')) AS DOUBLE)
      AS frequency_transactions,
    CAST(t.total_bet_nb AS DOUBLE) AS total_bet_nb,
    CAST(t.total_deposit_nb AS DOUBLE) AS total_deposit_nb,
    CAST(t.mean_bet_amount AS DOUBLE) AS mean_bet_amount,
    CAST(lb.target AS INTEGER) AS target
  FROM firsts f
  JOIN lasts l USING (customer_key)
  JOIN gaps g USING (customer_key)
  JOIN totals t USING (customer_key)
  JOIN labels lb USING (customer_key)
  LEFT JOIN birth_levels bl ON bl.band = {birth_band_sql('f.year_of_birth', edges)}
  LEFT JOIN tenure_levels tl ON tl.band = {tenure_band_sql('f.registration_date', cutoff)})"""
