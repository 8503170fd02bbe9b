"""ARIMA(p, 1, q) forecasts for every symbol in parallel.

Each symbol's priced closes form one group (bounded by its history). A small NumPy kernel
inside ``applyInArrow`` chooses the order on the whole series, refits it to the first part
and forecasts the rest, so one grouped pass gives orders, models and forecasts:

* estimation: least squares of the one-step errors by Gauss-Newton, without drift and with
  zeros before the start. Steps that leave the stationary and invertible models are
  shortened, so every order has a best fit;
* order: the lowest AIC = n ln(SSE / n) + 2 (p + q + 1), reached from four simple orders by
  moving to the best neighbour;
* forecast: one multi-step run with future shocks at zero, cumulated from the last training
  price, with no refit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import ship_with_tasks

ship_with_tasks(__name__)

MAX_ORDER = 3
STARTS = ((0, 0), (1, 0), (0, 1), (2, 2))
LONG_AR = 20
#: Roots of both lag polynomials stay this far from the unit circle.
MARGIN = 1e-2
#: Places after a series until responses to it are below rounding errors: where roots stay
#: :data:`WIDE_MARGIN` from the unit circle, and for all others.
WIDE_MARGIN = 4e-2
BRIEF_PADDING, PADDING = 1000, 4000
#: Transforms of single lags that a worker has made.
_MADE: dict = {}

SCHEMA = ("symbol string, status string, p int, d int, q int, aic double, n_obs long, n_train long, ar array<double>, ma array<double>, "
          "sigma2 double, forecasts array<struct<index: int, date: date, actual: double, predicted: double>>")

NUMBERS = pa.list_(pa.float64())
TYPES = {"symbol": pa.string(), "status": pa.string(), "p": pa.int32(), "d": pa.int32(), "q": pa.int32(), "aic": pa.float64(), "n_obs": pa.int64(),
         "n_train": pa.int64(), "ar": NUMBERS, "ma": NUMBERS, "sigma2": pa.float64(),
         "forecasts": pa.list_(pa.struct({"index": pa.int32(), "date": pa.date32(), "actual": pa.float64(), "predicted": pa.float64()}))}


def _lags(x: np.ndarray, k: int) -> np.ndarray:
    """The series shifted by 1 to ``k`` places, zeros first, as rows."""
    shifted = np.zeros((k, len(x)))
    for i in range(1, min(k, len(x) - 1) + 1):
        shifted[i - 1, i:] = x[:-i]
    return shifted


def _least_squares(rows: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Coefficients of the few ``rows`` whose sum is nearest to ``target`` (the smallest where several are)."""
    products, shared = rows @ rows.T, rows @ target
    spread = np.linalg.eigvalsh(products) if len(rows) else [0, 0]
    if spread[0] > 1e-6 * spread[-1]:
        # Rows far from dependent: solving directly gives the same digits in a fraction of the time.
        return np.linalg.solve(products, shared)
    return np.linalg.lstsq(products, shared, rcond=1e-12)[0]


def _of_lags(ma: np.ndarray, length: int) -> np.ndarray:
    """Fourier transform of 1, ma_1, ma_2, ... with zeros up to ``length``."""
    if (len(ma), length) not in _MADE:
        _MADE[len(ma), length] = np.exp(-2j * np.pi / length * np.outer(np.arange(1, len(ma) + 1), np.arange(length // 2 + 1)))
    return 1 + ma @ _MADE[len(ma), length]


def _without_ma(x: np.ndarray, ma: np.ndarray, times: int = 1, transforms: dict | None = None) -> np.ndarray:
    """Solve s_t + sum ma_j s_{t-j} = x_t for s, ``times`` times over, by dividing Fourier transforms.

    Zeros after the series keep its end from reaching its start, more of them the slower the
    response to a shock fades. ``transforms`` keeps those of ``x`` for callers that come again.
    """
    if not ma.any():
        return x
    padding = BRIEF_PADDING if _stable(ma[:0], ma, WIDE_MARGIN) else PADDING
    length = 1 << (len(x) + padding).bit_length()
    transforms = {} if transforms is None else transforms
    if length not in transforms:
        transforms[length] = np.fft.rfft(x, length)
    divisor = _of_lags(ma, length)
    return np.fft.irfft(transforms[length] / (divisor if times == 1 else divisor**times), length)[:len(x)]


def one_step_errors(y: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """e_t = y_t - sum ar_i y_{t-i} - sum ma_j e_{t-j}, with zeros before the start."""
    return _without_ma(y - ar @ _lags(y, len(ar)), ma)


def _stable(ar: np.ndarray, ma: np.ndarray, margin: float = MARGIN) -> bool:
    """Whether the roots of both polynomials are smaller than ``1 - margin``, by stepping their degree down to 0."""
    for coefs in (-ar, ma):
        rest = [c / (1 - margin)**i for i, c in enumerate(coefs.tolist(), 1)]
        while rest:
            last = rest.pop()
            if not abs(last) < 1:
                return False
            rest = [(c - last * d) / (1 - last * last) for c, d in zip(rest, reversed(rest), strict=True)]
    return True


def _start(y: np.ndarray, p: int, q: int) -> np.ndarray:
    """First coefficients: a long autoregression estimates the shocks, then one regression on lags of both."""
    long = _lags(y, min(LONG_AR, len(y) // 4) if q else 0)
    shocks = y - _least_squares(long, y) @ long if len(long) else y
    coefs = _least_squares(np.vstack([_lags(y, p), _lags(shocks, q)]), y)
    power = np.r_[1:p + 1, 1:q + 1]
    while not _stable(coefs[:p], coefs[p:]):
        coefs = coefs * 0.9**power
    return coefs


def fit_arma(y: np.ndarray, p: int, q: int) -> tuple[np.ndarray, np.ndarray, float]:
    """AR and MA coefficients with the least sum of squared one-step errors, and that sum."""
    if not p + q:
        return np.empty(0), np.empty(0), float(y @ y)
    coefs = _start(y, p, q)
    # Errors are the series without its moving-average part, less the weighted lags of that.
    # Their slopes are the same with that part removed twice, so only the series itself is transformed.
    transforms: dict = {}
    smooth = _without_ma(y, coefs[p:], 1, transforms)
    errors = smooth - coefs[:p] @ _lags(smooth, p)
    for _ in range(30):
        twice = _without_ma(y, coefs[p:], 2, transforms) if q else y
        slopes = np.vstack([_lags(smooth, p), _lags(twice - coefs[:p] @ _lags(twice, p), q)])
        step = _least_squares(slopes, errors)
        least = errors @ errors
        for _ in range(12):
            tried = coefs + step
            if _stable(tried[:p], tried[p:]):
                new = _without_ma(y, tried[p:], 1, transforms)
                new_errors = new - tried[:p] @ _lags(new, p)
                if new_errors @ new_errors < least:
                    coefs, smooth, errors = tried, new, new_errors
                    break
            step = step / 2
        if least - errors @ errors <= 1e-8 * least:
            break
    return coefs[:p], coefs[p:], float(errors @ errors)


def choose_order(y: np.ndarray) -> tuple[int, int, float] | None:
    """(p, q, AIC) of the best order, from simple orders on to better neighbours; None without a difference.

    An order is tried if there are more differences than coefficients.
    """
    found: dict[tuple[int, int], float] = {}

    def tried(orders) -> None:
        for p, q in orders:
            if (p, q) not in found and 0 <= p <= MAX_ORDER and 0 <= q <= MAX_ORDER and p + q < len(y):
                sse = fit_arma(y, p, q)[2]
                found[p, q] = len(y) * np.log(sse / len(y)) + 2 * (p + q + 1) if sse > 0 else -np.inf

    tried(STARTS)
    best = None
    while found and best != (best := min(found, key=lambda order: (found[order], sum(order), order))):
        tried((best[0] + i, best[1] + j) for i, j in ((1, 0), (-1, 0), (0, 1), (0, -1), (1, 1), (-1, -1)))
    return (*best, found[best]) if best else None


def forecast(prices_train: np.ndarray, ar: np.ndarray, ma: np.ndarray, steps: int) -> np.ndarray:
    """Multi-step price forecast: differences forecast with future shocks zero, cumulated."""
    y = np.diff(prices_train)
    past, shocks = [0.0] * len(ar) + y.tolist(), [0.0] * len(ma) + one_step_errors(y, ar, ma).tolist()
    ar, ma = ar.tolist(), ma.tolist()
    for _ in range(steps):
        past.append(sum(c * past[-i] for i, c in enumerate(ar, 1)) + sum(c * shocks[-j] for j, c in enumerate(ma, 1)))
        shocks.append(0.0)
    return prices_train[-1] + np.cumsum(past[len(past) - steps:])


def _model_group(rows: pa.Table, train_fraction: float) -> pa.Table:
    rows = rows.sort_by("date").combine_chunks()
    prices = rows["close"].to_numpy()
    n_train = int(np.floor(len(prices) * train_fraction))
    row = dict.fromkeys(TYPES) | {"symbol": rows["symbol"][0].as_py(), "status": "failed", "n_obs": len(prices), "n_train": n_train}
    forecasts = pa.nulls(1, TYPES["forecasts"])
    chosen = choose_order(np.diff(prices))
    if chosen:
        p, q, aic = chosen
        row |= {"p": p, "d": 1, "q": q, "aic": float(aic) if np.isfinite(aic) else None}
        if p + q < n_train - 1 and n_train < len(prices):
            ar, ma, sse = fit_arma(np.diff(prices[:n_train]), p, q)
            predicted = forecast(prices[:n_train], ar, ma, len(prices) - n_train)
            row |= {"status": "ok", "ar": ar.tolist(), "ma": ma.tolist(), "sigma2": sse / (n_train - 1)}
            held_out = [np.arange(len(predicted), dtype=np.int32), rows["date"][n_train:].combine_chunks(), prices[n_train:], predicted]
            structs = pa.StructArray.from_arrays([pa.array(c) for c in held_out], fields=list(TYPES["forecasts"].value_type))
            forecasts = pa.ListArray.from_arrays(pa.array([0, len(predicted)], pa.int32()), structs)
    return pa.table({name: forecasts if name == "forecasts" else pa.array([row[name]], kind) for name, kind in TYPES.items()})


def arima_models(prices: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """One row per symbol: its order, the model fitted to the first ``train_fraction`` of prices and the forecasts of the rest.

    The order has the lowest AIC on the whole series. ``status`` is 'failed' when the training
    part has no more differences than the order has coefficients, or nothing is left to forecast.
    """
    priced = prices.where(F.col("close").isNotNull()).select("symbol", "date", "close")
    return priced.groupBy("symbol").applyInArrow(lambda rows: _model_group(rows, train_fraction), SCHEMA)


def arima_orders(models: DataFrame) -> DataFrame:
    """Each symbol's order on its whole series; 'failed' only without two prices."""
    return models.select("symbol", F.when(F.col("p").isNull(), "failed").otherwise("ok").alias("status"), "p", "d", "q", "aic", "n_obs")


def arima_forecasts(models: DataFrame) -> DataFrame:
    """Forecasts next to the actual prices, one row for each held-out date."""
    return models.select("symbol", F.inline("forecasts"))


def arima_summary(models: DataFrame) -> DataFrame:
    """Status, order and hold-out error per symbol."""
    error = F.transform("forecasts", lambda f: (f["actual"] - f["predicted"]) * (f["actual"] - f["predicted"]))
    n_test = F.coalesce(F.size("forecasts"), F.lit(0)).cast("long")
    mse = F.when(F.size("forecasts") > 0, F.aggregate(error, F.lit(0.0), lambda total, e: total + e) / F.size("forecasts"))
    return models.select("symbol", "status", "p", "d", "q", "n_train", F.greatest(n_test, F.lit(0)).alias("n_test"), mse.alias("mse"), F.sqrt(mse).alias("rmse"))
