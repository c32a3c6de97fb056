"""Scoring stored forecasts against stored observations.

Observations are first reduced to one value per (city, Date, Time): the mean
observed temperature, or the wet/dry state of the gauges.  Forecast rows are
then equi-joined on that key as stored (no zone alignment); the join's small
side is chosen at run time by adaptive execution from its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions import date_time, hours_between, time_of
from isobar.operators.forecasts import FORECAST_SOURCES
from isobar.operators.gauges import measured_days
from isobar.operators.vintages import PERCENTILE_ACCURACY, latest_hourly_vintage
from isobar.session import ship_package

KEY = ["city", "Date", "Time"]
WET_PROBABILITY = 50
MIN_OBSERVED_HOURS = 18
MIN_FIT_PAIRS = 30
LEAD_BANDS = [(0, 11, "0-11"), (12, 23, "12-23"), (24, 47, "24-47")]


LOCAL_ZONE = "Europe/London"
LOCAL_TIME_MODELS = ("AccuWeather",)


def utc_of(local) -> F.Column:
    """UTC of a UK wall clock; NULL where a clock change repeats or skips it."""
    hour = F.expr("INTERVAL 1 HOUR")
    utc = F.convert_timezone(F.lit(LOCAL_ZONE), F.lit("UTC"), local)
    same = [F.convert_timezone(F.lit("UTC"), F.lit(LOCAL_ZONE), t) == local
            for t in (utc, utc - hour, utc + hour)]
    return F.when(same[0] & ~same[1] & ~same[2], utc)


def utc_clock(rows: DataFrame, **local) -> DataFrame:
    """The distinct values of some columns of ``rows`` with the UTC of the UK wall clock they give.

    ``local`` has a column for each name and, as ``at``, a function from their struct to a time.  Times that a
    clock change repeats or skips are left out.  Stored times are whole hours, so there are a few thousand
    a year however many rows have them.  They are converted within one array: from rows, the
    optimizer would copy the conversion into the filters of whatever they are joined to.
    """
    at = local.pop("at")
    times = rows.agg(F.collect_set(F.struct(*[c.alias(name) for name, c in local.items()])).alias("times"))
    found = F.transform("times", lambda t: F.struct(t.alias("t"), utc_of(at(t)).alias("utc")))
    return times.select(F.explode(found).alias("c")).select("c.t.*", "c.utc").where(F.col("utc").isNotNull())


def in_utc(hourly: DataFrame) -> DataFrame:
    """Hourly forecasts with issue and valid time in UTC, like the observations'.

    Issue times, and the valid times of ``LOCAL_TIME_MODELS``, are stored as UK
    wall clock.  Rows without a clear UTC time are left out.
    """
    is_local = F.col("model").isin(*LOCAL_TIME_MODELS)
    issued = utc_clock(hourly, _issued=F.col("ForecastTaken"), at=lambda t: t["_issued"]).withColumnRenamed("utc", "_issued_utc")
    valid = utc_clock(hourly.where(is_local), _date=F.col("Date"), _time=F.col("Time"),
                      at=lambda t: date_time(t["_date"], t["_time"]))
    valid = valid.select("_date", "_time", F.to_date("utc").alias("_utc_date"), time_of("utc").alias("_utc_time"))
    timed = hourly.where(F.col("Date").isNotNull() & F.col("Time").isNotNull())
    aligned = timed.join(F.broadcast(issued), F.col("ForecastTaken") == F.col("_issued")).join(
        F.broadcast(valid), is_local & (F.col("Date") == F.col("_date")) & (F.col("Time") == F.col("_time")), "left")
    replaced = {"ForecastTaken": F.col("_issued_utc"), "Date": F.when(is_local, F.col("_utc_date")).otherwise(F.col("Date")),
                "Time": F.when(is_local, F.col("_utc_time")).otherwise(F.col("Time"))}
    return aligned.where(~is_local | F.col("_utc_date").isNotNull()).select(
        *[replaced.get(c, F.col(c)).alias(c) for c in hourly.columns])


def _d(name):
    return F.col(name).cast("double")


def observed_temperature(obs: DataFrame) -> DataFrame:
    """Mean non-NULL observed temperature per (city, Date, Time)."""
    return obs.groupBy(*KEY).agg(F.avg(_d("Temperature")).alias("observed")) \
        .where(F.col("observed").isNotNull())


def temperature_pairs(hourly: DataFrame, obs: DataFrame) -> DataFrame:
    """Forecast/observed temperature pairs with their lead time in whole hours."""
    forecasts = hourly.where(F.col("Temperature").isNotNull() & F.col("Date").isNotNull()
                             & F.col("Time").isNotNull())
    pairs = forecasts.join(observed_temperature(obs), KEY)
    lead = hours_between("ForecastTaken", date_time("Date", "Time"))
    return pairs.select(*KEY, "model", "ForecastTaken", lead.cast("int").alias("lead_hours"),
                        _d("Temperature").alias("f"), F.col("observed").alias("o")) \
        .where(F.col("lead_hours").isNotNull())


def error_scores():
    e = F.col("f") - F.col("o")
    return [F.count("*").alias("n"), F.avg(e).alias("bias"), F.avg(F.abs(e)).alias("mae"),
            F.sqrt(F.avg(e * e)).alias("rmse")]


def hourly_temperature_verification(hourly: DataFrame, obs: DataFrame) -> DataFrame:
    """Count, bias, MAE and RMSE of hourly temperature per model and lead hour."""
    return temperature_pairs(hourly, obs).groupBy("model", "lead_hours").agg(*error_scores())


def persistence_skill(hourly: DataFrame, obs: DataFrame) -> DataFrame:
    """Temperature skill against persistence per model and lead hour.

    Persistence forecasts that the temperature observed at the issue time
    holds for every later hour, all times in UTC.  Only leads of an hour or more
    count, and pairs with an observed value both at the valid and the issue time.  skill = 1 -
    MSE(model) / MSE(persistence), NULL where persistence is exact.
    """
    issued = observed_temperature(obs).select(
        F.col("city").alias("_city"), F.col("Date").alias("_date"),
        F.col("Time").alias("_time"), F.col("observed").alias("p"))
    pairs = temperature_pairs(in_utc(hourly), obs).where(F.col("lead_hours") >= 1)
    at_issue = (pairs["city"] == issued["_city"]) \
        & (F.to_date(pairs["ForecastTaken"]) == issued["_date"]) \
        & (F.date_format(pairs["ForecastTaken"], "HH:mm:ss") == issued["_time"])
    scored = pairs.join(issued, at_issue)
    ef, ep = F.col("f") - F.col("o"), F.col("p") - F.col("o")
    out = scored.groupBy("model", "lead_hours").agg(
        F.count("*").alias("n"), F.avg(ef * ef).alias("mse_model"),
        F.avg(ep * ep).alias("mse_persistence"))
    skill = F.when(F.col("mse_persistence") > 0,
                   1 - F.col("mse_model") / F.col("mse_persistence"))
    return out.withColumn("skill", skill)


#: Errors closer than this count as equal (°C).
TIE = 0.001


def model_head_to_head(hourly: DataFrame, obs: DataFrame) -> DataFrame:
    """Every two models on the cases that both forecast: the same city, issue and valid hour.

    ``hourly`` has its times in UTC.  ``gain`` is how much smaller the second model's error is, as the mean
    of daily means, and ``t`` divides it by its standard error over the days, since the hours of one day err
    together.  Of a model's repeated rows for one case the largest id counts.
    """
    valid = date_time("Date", "Time")
    models = sorted(FORECAST_SOURCES)
    newest = [F.max_by(F.when(F.col("model") == m, _d("Temperature")), F.when(F.col("model") == m, F.col("id"))).alias(m)
              for m in models]
    cases = (hourly.where(F.col("Temperature").isNotNull() & (valid > F.col("ForecastTaken")))
             .groupBy(*KEY, "ForecastTaken").agg(*newest).join(observed_temperature(obs), KEY))
    error = {m: F.abs(F.col(f"`{m}`") - F.col("observed")) for m in models}
    pairs = F.array(*[F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), error[a].alias("a"), error[b].alias("b"))
                      for i, a in enumerate(models) for b in models[i + 1:]])
    met = cases.select("Date", F.explode(pairs).alias("p")).select("Date", "p.*").where("a is not null and b is not null")
    a, b = F.col("a"), F.col("b")
    daily = met.groupBy("model_a", "model_b", "Date").agg(
        F.count("*").alias("n"), F.sum("a").alias("sum_a"), F.sum("b").alias("sum_b"), F.avg(a - b).alias("gain"),
        F.count(F.when(b - a >= TIE, 1)).alias("wins_a"), F.count(F.when(a - b >= TIE, 1)).alias("wins_b"))
    total = F.sum("n")
    scored = daily.groupBy("model_a", "model_b").agg(
        total.alias("n"), (F.sum("sum_a") / total).alias("mae_a"), (F.sum("sum_b") / total).alias("mae_b"),
        F.sum("wins_a").alias("wins_a"), F.sum("wins_b").alias("wins_b"), F.count("*").alias("days"),
        F.avg("gain").alias("gain"), F.stddev_samp("gain").alias("spread"))
    t = F.when(F.col("spread") > 0, F.col("gain") / (F.col("spread") / F.sqrt("days")))
    return scored.withColumn("t", t).drop("spread")


def _lead_window(pairs: DataFrame, last: int) -> DataFrame:
    return pairs.where(F.col("lead_hours").between(0, last))


def model_ranking_by_city(hourly: DataFrame, obs: DataFrame) -> DataFrame:
    """Models ranked per city by day-one mean absolute temperature error."""
    scored = _lead_window(temperature_pairs(hourly, obs), 23).groupBy("city", "model").agg(
        F.count("*").alias("n"), F.avg(F.abs(F.col("f") - F.col("o"))).alias("mae"))
    w = Window.partitionBy("city").orderBy("mae", "model")
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))


def approx_error_quantiles(hourly: DataFrame, obs: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of absolute error per model."""
    e = F.abs(F.col("f") - F.col("o"))
    q = F.percentile_approx(e, [0.5, 0.9], PERCENTILE_ACCURACY)
    out = _lead_window(temperature_pairs(hourly, obs), 47).groupBy("model") \
        .agg(F.count("*").alias("n"), q.alias("q"))
    return out.select("model", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def temperature_bias_correction(hourly: DataFrame, obs: DataFrame) -> DataFrame:
    """Least-squares fit observed = a + b * forecast per city and model.

    The fit uses Spark's streaming regression aggregates (centred sums), so it
    is one partial aggregation and numerically stable.
    """
    pairs = _lead_window(temperature_pairs(hourly, obs), 47)
    f, o = F.col("f"), F.col("o")
    fit = pairs.groupBy("city", "model").agg(
        F.count("*").alias("n"), F.min(f).alias("fmin"), F.max(f).alias("fmax"),
        F.regr_intercept(o, f).alias("a"), F.regr_slope(o, f).alias("b"),
        F.sqrt(F.avg((f - o) * (f - o))).alias("rmse_raw"),
        F.regr_sxx(o, f).alias("sxx"), F.regr_syy(o, f).alias("syy"),
        F.regr_sxy(o, f).alias("sxy"))
    fit = fit.where((F.col("n") >= MIN_FIT_PAIRS) & (F.col("fmin") < F.col("fmax")))
    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    return fit.select("city", "model", "n", "a", "b", "rmse_raw",
                      F.least(F.sqrt(sse / F.col("n")), F.col("rmse_raw")).alias("rmse_fit"))


def daily_temperature_verification(daily: DataFrame, obs: DataFrame) -> DataFrame:
    """Daily max/min temperature errors against observed extremes, by lead day."""
    timed = obs.where(F.col("Time").isNotNull() & F.col("Temperature").isNotNull())
    per_time = timed.groupBy("city", "Date", "Time").agg(
        F.max(_d("Temperature")).alias("tmax"), F.min(_d("Temperature")).alias("tmin"))
    extremes = per_time.groupBy("city", "Date").agg(
        F.count("*").alias("times"), F.max("tmax").alias("obs_max"),
        F.min("tmin").alias("obs_min")).where(F.col("times") >= MIN_OBSERVED_HOURS)
    scored = daily.join(extremes, ["city", "Date"]).withColumn(
        "lead_days", F.datediff("Date", F.to_date("ForecastTaken")).cast("int"))
    dmax = _d("MaxTemperature") - F.col("obs_max")
    dmin = _d("MinTemperature") - F.col("obs_min")
    return scored.groupBy("model", "lead_days").agg(
        F.count("MaxTemperature").alias("n_max"), F.avg(F.abs(dmax)).alias("mae_max"),
        F.avg(dmax).alias("bias_max"),
        F.count("MinTemperature").alias("n_min"), F.avg(F.abs(dmin)).alias("mae_min"),
        F.avg(dmin).alias("bias_min"))


# The 16 compass points in clockwise order from north, 22.5 degrees apart.
COMPASS_POINTS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
                  "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]
# Models whose stored wind speed is in m/s; the others store km/h.
WIND_IN_MS = ["MetOffice"]
KMH_PER_MS = 3.6


def compass_degrees(text) -> F.Column:
    """Degrees clockwise from north of a compass-point name; NULL if unknown."""
    pos = F.array_position(F.array(*[F.lit(p) for p in COMPASS_POINTS]),
                           F.upper(F.trim(text)))
    return F.when(pos > 0, (pos - 1) * F.lit(360.0 / len(COMPASS_POINTS)))


def observed_wind(obs: DataFrame) -> DataFrame:
    """Observed wind per (city, Date, Time): mean speed in m/s and the
    direction of the mean unit vector of the compass readings.

    A key whose readings cancel out exactly has no direction.
    """
    rad = F.radians(compass_degrees(F.col("WindDirection")))
    per_key = obs.groupBy(*KEY).agg(
        F.avg(_d("WindSpeed")).alias("o_speed"),
        F.avg(F.sin(rad)).alias("s"), F.avg(F.cos(rad)).alias("c"))
    has_dir = F.sqrt(F.col("s") * F.col("s") + F.col("c") * F.col("c")) > 1e-9
    o_dir = F.when(has_dir, F.pmod(F.degrees(F.atan2("s", "c")), F.lit(360.0)))
    return per_key.select(*KEY, "o_speed", o_dir.alias("o_dir")) \
        .where(F.col("o_speed").isNotNull() | F.col("o_dir").isNotNull())


def angle_error(a, b) -> F.Column:
    """Smallest absolute angle in degrees between two bearings."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    d = F.pmod(F.abs(a - b), F.lit(360.0))
    return F.least(d, 360.0 - d)


def wind_verification(hourly: DataFrame, obs: DataFrame) -> DataFrame:
    """Hourly wind speed and direction error per model and lead hour, in UTC.

    Forecast speeds are brought to m/s (the km/h models divided by 3.6) to
    match the observations.  Speed scores count pairs with both speeds,
    direction scores pairs with both bearings.
    """
    forecasts = in_utc(hourly).where(F.col("WindSpeed").isNotNull()
                                     | F.col("WindDirection").isNotNull())
    speed = F.when(F.col("model").isin(*WIND_IN_MS), _d("WindSpeed")) \
        .otherwise(_d("WindSpeed") / KMH_PER_MS)
    lead = hours_between("ForecastTaken", date_time("Date", "Time"))
    pairs = forecasts.join(observed_wind(obs), KEY).select(
        "model", lead.cast("int").alias("lead_hours"),
        (speed - F.col("o_speed")).alias("e"),
        angle_error(_d("WindDirection"), F.col("o_dir")).alias("de")) \
        .where(F.col("lead_hours").isNotNull())
    e, de = F.col("e"), F.col("de")
    return pairs.groupBy("model", "lead_hours").agg(
        F.count(e).alias("n_speed"), F.avg(e).alias("speed_bias"),
        F.avg(F.abs(e)).alias("speed_mae"), F.sqrt(F.avg(e * e)).alias("speed_rmse"),
        F.count(de).alias("n_direction"), F.avg(de).alias("direction_mae")) \
        .where((F.col("n_speed") > 0) | (F.col("n_direction") > 0))


def rain_state(obs: DataFrame) -> DataFrame:
    """Observed wet (1) or dry (0) per (city, Date, Time) from gauge rainfall."""
    avg = _d("AvgRainfall")
    state = obs.groupBy(*KEY).agg(F.max(avg > 0).alias("wet"), F.max(avg).alias("mx"),
                                  F.min(avg).alias("mn"))
    o = F.when(F.col("wet"), 1).when((F.col("mx") == 0) & (F.col("mn") == 0), 0)
    return state.select(*KEY, o.alias("o")).where(F.col("o").isNotNull())


def rain_pairs(hourly: DataFrame, obs: DataFrame) -> DataFrame:
    """Forecast rain probability against the observed state, leads 0 to 47."""
    forecasts = hourly.where(F.col("RainProbability").isNotNull())
    pairs = forecasts.join(rain_state(obs), KEY)
    lead = hours_between("ForecastTaken", date_time("Date", "Time"))
    return pairs.select("model", lead.alias("lead_hours"), _d("RainProbability").alias("p"), "o") \
        .where(F.col("lead_hours").between(0, 47))


MAX_DAILY_LEAD = 13


def observed_wet_days(obs: DataFrame) -> DataFrame:
    """Observed wet (1) or dry (0) per (city, Date) from gauge rainfall.

    A day counts when at least ``MIN_OBSERVED_HOURS`` distinct observation times
    have a rainfall value.  It is wet when any of them shows rain.
    """
    avg = _d("AvgRainfall")
    timed = obs.where(F.col("Date").isNotNull() & F.col("Time").isNotNull() & avg.isNotNull())
    per_time = timed.groupBy("city", "Date", "Time").agg(F.max(avg).alias("mx"))
    per_day = per_time.groupBy("city", "Date").agg(
        F.count("*").alias("times"), F.max("mx").alias("mx"))
    return per_day.where(F.col("times") >= MIN_OBSERVED_HOURS) \
        .select("city", "Date", (F.col("mx") > 0).cast("int").alias("o"))


def daily_rain_brier(daily: DataFrame, obs: DataFrame) -> DataFrame:
    """Brier score of daily rain probability per model and lead day (0-13)."""
    forecasts = daily.where(F.col("RainProbability").isNotNull())
    pairs = forecasts.join(observed_wet_days(obs), ["city", "Date"]).select(
        "model", F.datediff("Date", F.to_date("ForecastTaken")).cast("int").alias("lead_days"),
        _d("RainProbability").alias("p"), "o") \
        .where(F.col("lead_days").between(0, MAX_DAILY_LEAD))
    err = F.col("p") / 100 - F.col("o")
    return pairs.groupBy("model", "lead_days").agg(
        F.count("*").alias("n"), F.avg(err * err).alias("brier"),
        F.avg(F.col("o").cast("double")).alias("base_rate"))


def rain_contingency(hourly: DataFrame, obs: DataFrame) -> DataFrame:
    """Hits, misses, false alarms and correct negatives per model."""
    fw = F.col("p") >= WET_PROBABILITY
    ow = F.col("o") == 1
    n = lambda cond: F.count(F.when(cond, 1)).alias
    return rain_pairs(hourly, obs).groupBy("model").agg(
        n(fw & ow)("hits"), n(~fw & ow)("misses"), n(fw & ~ow)("false_alarms"),
        n(~fw & ~ow)("correct_negatives"))


def rain_brier_score(hourly: DataFrame, obs: DataFrame) -> DataFrame:
    """Brier score and observed frequency per model and lead-time band."""
    lead = F.col("lead_hours")
    band = None
    for lo, hi, name in LEAD_BANDS:
        cond = lead.between(lo, hi)
        band = F.when(cond, name) if band is None else band.when(cond, name)
    err = F.col("p") / 100 - F.col("o")
    return rain_pairs(hourly, obs).groupBy("model", band.alias("lead_band")).agg(
        F.count("*").alias("n"), F.avg(err * err).alias("brier"),
        F.avg(F.col("o").cast("double")).alias("base_rate"))


def rain_probability_calibration(hourly: DataFrame, obs: DataFrame) -> DataFrame:
    """Reliability table: observed rain frequency per band of forecast probability."""
    bin_ = F.least(F.floor(F.col("p") / 10) * 10, F.lit(90)).cast("int")
    return rain_pairs(hourly, obs).groupBy("model", bin_.alias("bin")).agg(
        F.count("*").alias("n"), F.avg(F.col("p") / 100).alias("mean_prob"),
        F.avg(F.col("o").cast("double")).alias("observed_freq"))


BLEND_OUTPUT = "term string, weight double, n bigint"


def _blend_solver(models: list[str]):
    """A mapInPandas function solving the blend's normal equations.

    Built as a closure so that it travels to the Python workers by value.
    """
    def solve(batches):
        import numpy as np
        import pandas as pd
        k = len(models)
        for stats in batches:
            for _, row in stats.iterrows():
                n = int(row["n"])
                cov = np.array([[row[f"c_{min(i, j)}_{max(i, j)}"] for j in range(k)]
                                for i in range(k)], dtype=float)
                cxy = np.array([row[f"c_{i}_y"] for i in range(k)], dtype=float)
                means = np.array([row[f"m_{i}"] for i in range(k)], dtype=float)
                if n <= k or not np.all(np.isfinite(cov)) or np.linalg.matrix_rank(cov) < k:
                    raise ValueError("the blend has no unique least-squares solution")
                w = np.linalg.solve(cov, cxy)
                c = float(row["m_y"] - means @ w)
                yield pd.DataFrame({"term": ["intercept", *models],
                                    "weight": [c, *map(float, w)], "n": [n] * (k + 1)})
    return solve


def model_blend_weights(hourly: DataFrame, obs: DataFrame) -> DataFrame:
    """One linear blend of the four models' latest temperatures over all cities.

    The normal equations are built from covariances computed by a single
    partial aggregation; only the resulting 4x4 system (one row) is solved in
    Python, on an executor.
    """
    latest = latest_hourly_vintage(hourly)
    cols = [F.max(F.when(F.col("model") == m, F.col("Temperature"))).alias(f"x{i}")
            for i, m in enumerate(FORECAST_SOURCES)]
    wide = latest.groupBy(*KEY).agg(*cols).join(observed_temperature(obs), KEY)
    k = len(FORECAST_SOURCES)
    xs = [F.col(f"x{i}") for i in range(k)]
    complete = wide
    for x in xs:
        complete = complete.where(x.isNotNull())
    y = F.col("observed")
    aggs = [F.count("*").alias("n"), F.avg(y).alias("m_y")]
    aggs += [F.avg(xs[i]).alias(f"m_{i}") for i in range(k)]
    aggs += [F.covar_pop(xs[i], xs[j]).alias(f"c_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.covar_pop(xs[i], y).alias(f"c_{i}_y") for i in range(k)]
    stats = complete.agg(*aggs)
    ship_package()
    return stats.mapInPandas(_blend_solver(list(FORECAST_SOURCES)), BLEND_OUTPUT)


def daily_rain_volume_verification(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Errors of the daily rain volume against the gauges' measured days, per model and lead day.

    ``history`` holds the gauges' readings (see :mod:`isobar.operators.gauges`).
    """
    pairs = daily.where(F.col("RainVolume").isNotNull()).join(measured_days(history), ["city", "Date"]).select(
        "model", F.datediff("Date", F.to_date("ForecastTaken")).alias("lead_days"),
        _d("RainVolume").alias("f"), F.col("observed").alias("o"))
    n, *errors = error_scores()
    return pairs.groupBy("model", "lead_days").agg(n, F.avg("o").alias("mean_observed"), *errors)


def pool_adjacent_violators(n: list[int], wet: list[int]) -> list[float]:
    """The non-decreasing shares closest to ``wet / n`` in weighted squares.

    Neighbouring groups that fall are pooled until none does.  Shares are compared by
    cross-multiplied counts, so equal ones are never split by rounding.
    """
    pools: list[list[int]] = []
    for count, hits in zip(n, wet):
        pools.append([count, hits, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return [hits / count for count, hits, groups in pools for _ in range(groups)]


def rain_probability_correction(hourly: DataFrame, obs: DataFrame) -> DataFrame:
    """For each model and stated rain probability, how often it rained and the corrected probability.

    The correction is the isotonic regression of observed rain on the stated probability.  Pairs are
    counted for each probability first, so a model's group has as many rows as there are different
    probabilities, about a hundred, at any size.
    """
    counted = rain_pairs(hourly, obs).groupBy("model", F.col("p").cast("double").alias("RainProbability")).agg(
        F.count("*").alias("n"), F.sum(F.col("o").cast("long")).alias("wet"))

    def correct(group):
        group = group.sort_values("RainProbability")
        group["corrected"] = pool_adjacent_violators(group["n"].tolist(), group["wet"].tolist())
        group["observed_share"] = group["wet"] / group["n"]
        return group[["model", "RainProbability", "n", "observed_share", "corrected"]]

    ship_package()
    return counted.groupBy("model").applyInPandas(
        correct, "model string, RainProbability double, n long, observed_share double, corrected double")
