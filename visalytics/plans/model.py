"""The cross-section for the selection model and the fitted models.

Does the bloc's visa requirement (selection) depend on the regime score, and
do rejection rates of visa-requiring countries depend on income once
selection is accounted for?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visalytics import constants as C
from visalytics.functions import stats
from visalytics.operators import relational as R
from visalytics.operators import selection as M
from visalytics.operators.fixed_effects import fit_fixed_effects
from visalytics.plans.rejection import with_bloc_waiver

MODEL_YEAR = 2019
FRAME_COLUMNS = ("country_iso3", "rejection_rate", "region", "selected", "polity2", "gdp_pp_pc")
TOBIT_TERMS = (
    "gamma_(Intercept)", "gamma_polity2", "beta_(Intercept)", "beta_gdp_pp_pc", "sigma", "rho",
)


def regime_scores_iso3(regime: DataFrame, countries: DataFrame) -> DataFrame:
    """Regime scores with ISO3 codes: hand overrides, else the dictionary's numeric code."""
    override_codes = [c for c, _ in C.REGIME_CODE_OVERRIDES]
    ov = F.create_map(*[F.lit(v) for pair in C.REGIME_CODE_OVERRIDES for v in pair])
    fixed = regime.where(F.col("ccode").isin(override_codes)).withColumn("iso3c", F.element_at(ov, F.col("ccode")))
    rest = regime.where(~F.coalesce(F.col("ccode").isin(override_codes), F.lit(False)))
    dim = countries.where(F.col("cown").isNotNull()).select("cown", "iso3c")
    rest = rest.join(dim, rest["ccode"] == dim["cown"], "left").drop("cown")
    return fixed.unionByName(rest).select("ccode", "year", "polity2", "iso3c")


def indicators_wide(indicators: DataFrame, codes: DataFrame, year: int = MODEL_YEAR) -> DataFrame:
    """One row per code with one column per requested indicator (NULL when absent)."""
    wanted = [code for code, _ in C.INDICATORS]
    rows = indicators.where((F.col("year") == year) & F.col("indicator").isin(wanted))
    rows = rows.join(codes.select(F.col("country_iso3").alias("iso3c")).distinct(), "iso3c", "left_semi")
    return rows.groupBy("iso3c").agg(
        *[F.max(F.when(F.col("indicator") == code, F.col("value"))).alias(name) for code, name in C.INDICATORS]
    )


def model_frame(
    panel: DataFrame,
    requirements: DataFrame,
    regime_iso3: DataFrame,
    indicators: DataFrame,
    year: int = MODEL_YEAR,
    regime_year: int | None = None,
) -> DataFrame:
    """Country rows with rejection rate, region, selected (visa required), regime score and income."""
    regime_year = year - 1 if regime_year is None else regime_year
    rows = with_bloc_waiver(R.complete_cases(panel.where(F.col("year") == year)), requirements)
    patches = F.create_map(*[F.lit(v) for pair in C.MODEL_WAIVER_PATCHES for v in pair])
    rows = rows.withColumn(
        "waiver", F.coalesce(F.element_at(patches, F.col("country_iso3")), F.col("waiver")).cast("int")
    )
    scores = regime_iso3.where(F.col("year") == regime_year).select("iso3c", "polity2")
    rows = R.lookup(rows, scores, {"country_iso3": "iso3c"}, ["polity2"])
    gdp_code = C.INDICATORS[0][0]
    gdp = indicators.where((F.col("year") == year) & (F.col("indicator") == gdp_code)).select(
        "iso3c", F.col("value").alias("gdp_pp_pc")
    )
    rows = R.lookup(rows, gdp, {"country_iso3": "iso3c"}, ["gdp_pp_pc"])
    rows = rows.where(
        F.col("waiver").isNotNull() & F.col("rejection_rate").isNotNull()
        & F.col("polity2").isNotNull() & F.col("gdp_pp_pc").isNotNull()
    )
    return rows.withColumn("selected", (1 - F.col("waiver")).cast("int")).select(*FRAME_COLUMNS)


def model_frames(
    panel: DataFrame,
    requirements: DataFrame,
    regime_iso3: DataFrame,
    indicators: DataFrame,
    first_year: int = C.PANEL_FIRST_YEAR,
    last_year: int = C.PANEL_LAST_YEAR,
) -> DataFrame:
    """``model_frame`` of every panel year in one plan, with a ``year`` column.

    Panel year Y takes regime scores of year Y - 1 and indicators of year Y:
    both joins are keyed by (code, year), so all years share one scan of each
    input instead of one plan per year.
    """
    rows = with_bloc_waiver(R.complete_cases(panel.where(F.col("year").between(first_year, last_year))), requirements)
    patches = F.create_map(*[F.lit(v) for pair in C.MODEL_WAIVER_PATCHES for v in pair])
    rows = rows.withColumn(
        "waiver", F.coalesce(F.element_at(patches, F.col("country_iso3")), F.col("waiver")).cast("int")
    )
    scores = regime_iso3.where(F.col("year").between(first_year - 1, last_year - 1)).select(
        "iso3c", (F.col("year") + 1).alias("__for_year"), "polity2"
    )
    rows = R.lookup(rows, scores, {"country_iso3": "iso3c", "year": "__for_year"}, ["polity2"])
    gdp_code = C.INDICATORS[0][0]
    gdp = indicators.where(F.col("year").between(first_year, last_year) & (F.col("indicator") == gdp_code)).select(
        "iso3c", F.col("year").alias("__for_year"), F.col("value").alias("gdp_pp_pc")
    )
    rows = R.lookup(rows, gdp, {"country_iso3": "iso3c", "year": "__for_year"}, ["gdp_pp_pc"])
    rows = rows.where(
        F.col("waiver").isNotNull() & F.col("rejection_rate").isNotNull()
        & F.col("polity2").isNotNull() & F.col("gdp_pp_pc").isNotNull()
    )
    return rows.withColumn("selected", (1 - F.col("waiver")).cast("int")).select(
        *FRAME_COLUMNS, F.col("year").cast("int").alias("year")
    )


def _single_group(frame: DataFrame) -> DataFrame:
    return frame.withColumn("__g", F.lit(0))


def _check_selection(moments: dict, key) -> None:
    m = moments.get(key)
    if m is None or m["n"] == 0:
        raise M.FitError("the model frame is empty")
    if m["n_sel"] in (0, m["n"]):
        raise M.FitError("selected takes only one value; the selection model is not identified")


def _fit_inputs(frame: DataFrame):
    rows, moments = M.prepare(_single_group(frame), "__g", "selected", "polity2", "rejection_rate", "gdp_pp_pc")
    _check_selection(moments, 0)
    return rows, moments


def selection_probit(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Probit of selected on polity2: estimates, standard errors and log-likelihood."""
    rows, moments = _fit_inputs(frame)
    fit = M.fit_probit(rows, "__g", moments)[0]
    if not fit["converged"]:
        raise M.FitError("the probit likelihood has no maximum (perfect separation?)")
    n = int(moments[0]["n"])
    se = [float(v) for v in (fit["cov"].diagonal() ** 0.5)]
    data = [
        ("(Intercept)", float(fit["gamma"][0]), se[0], n),
        ("polity2", float(fit["gamma"][1]), se[1], n),
        ("log_likelihood", float(fit["ll"]), None, n),
    ]
    return spark.createDataFrame(data, "term string, estimate double, std_error double, n bigint")


def heckman_two_step(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Selection-corrected OLS: probit, then rejection rate on income and λ."""
    rows, moments = _fit_inputs(frame)
    probit = M.fit_probit(rows, "__g", moments)
    if not probit[0]["converged"]:
        raise M.FitError("the probit likelihood has no maximum (perfect separation?)")
    two = M.fit_two_step(rows, "__g", moments, probit)[0]
    gam = probit[0]["gamma"]
    data = [
        ("gamma_(Intercept)", float(gam[0])),
        ("gamma_polity2", float(gam[1])),
        ("beta_(Intercept)", float(two["beta"][0])),
        ("beta_gdp_pp_pc", float(two["beta"][1])),
        ("beta_lambda", float(two["beta_lambda"])),
        ("sigma", float(two["sigma"])),
        ("rho", float(two["rho"])),
    ]
    return spark.createDataFrame(data, "term string, estimate double")


def _tobit_start(probit: dict, two: dict) -> dict:
    import math

    start = {}
    for k in probit:
        rho = max(-0.99, min(0.99, two[k]["rho"]))
        g = probit[k]["gamma_s"]
        b = two[k]["beta_s"]
        start[k] = [g[0], g[1], b[0], b[1], math.log(two[k]["sigma"]), math.atanh(rho)]
    return start


def fit_selection_models(rows: DataFrame, group: str, moments: dict) -> dict:
    """Probit, two-step and ML fits for every group with enough variation."""
    probit = M.fit_probit(rows, group, moments)
    two = M.fit_two_step(rows, group, moments, probit)
    return M.fit_tobit2(rows, group, moments, M.search_correlation(rows, group, _tobit_start(probit, two)))


def selection_model_fit(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Tobit-2 maximum-likelihood fit; from the two-step estimates it first looks for the best correlation."""
    rows, moments = _fit_inputs(frame)
    fit = fit_selection_models(rows, "__g", moments)[0]
    data = [
        (term, float(est), float(se) if se == se else None, fit["converged"])
        for term, est, se in zip(TOBIT_TERMS, fit["estimate"], fit["std_error"])
    ]
    data.append(("log_likelihood", float(fit["ll"]), None, fit["converged"]))
    return spark.createDataFrame(data, "term string, estimate double, std_error double, converged boolean")


def expected_rejection_rates(frame: DataFrame, fit: DataFrame) -> DataFrame:
    """Each country's modelled chance that a visa is required, and its expected rejection rate given that.

    ``fit`` is the result of ``selection_model_fit``.  The expected rate counts
    what selection tells about the error.  All modelled values are NULL if the
    fit did not converge.
    """
    rows = fit.collect()
    value = {row["term"]: row["estimate"] for row in rows}
    converged = F.lit(all(row["converged"] for row in rows))
    g0, g1, b0, b1, sigma, rho = (F.lit(value[term]) for term in TOBIT_TERMS)
    index = g0 + g1 * F.col("polity2")
    selected = F.col("selected") == 1
    error = F.when(selected, stats.mills(index)).otherwise(-stats.mills(-index))
    expected = F.when(converged, b0 + b1 * F.col("gdp_pp_pc") + rho * sigma * error)
    return frame.select(
        "country_iso3", "region", "selected", "rejection_rate",
        F.when(converged, F.exp(stats.log_norm_cdf(index))).alias("p_required"),
        expected.alias("expected_rate"),
        F.when(selected, F.col("rejection_rate") / expected).alias("ratio"),
    )


def selection_model_by_year(spark: SparkSession, frames: DataFrame, min_rows: int = 5) -> DataFrame:
    """Fits per year in the same passes; years without enough data get NULL rows."""
    rows, moments = M.prepare(frames, "year", "selected", "polity2", "rejection_rate", "gdp_pp_pc")
    fittable = {
        k: m for k, m in moments.items() if m["n"] >= min_rows and m["n_sel"] not in (0, m["n"])
    }
    fits = {}
    if fittable:
        subset = rows.where(F.col("year").isin(list(fittable)))
        fits = fit_selection_models(subset, "year", fittable)
    data = []
    years = range(C.PANEL_FIRST_YEAR, C.PANEL_LAST_YEAR + 1)
    for y in years:
        fit = fits.get(y)
        for i, term in enumerate(TOBIT_TERMS):
            if fit is None:
                data.append((y, term, None, None, False))
            else:
                se = fit["std_error"][i]
                data.append((y, term, float(fit["estimate"][i]), float(se) if se == se else None, fit["converged"]))
        if fit is None:
            data.append((y, "log_likelihood", None, None, False))
        else:
            data.append((y, "log_likelihood", float(fit["ll"]), None, fit["converged"]))
    return spark.createDataFrame(
        data, "year int, term string, estimate double, std_error double, converged boolean"
    )


def rejection_fixed_effects(spark: SparkSession, frames: DataFrame) -> DataFrame:
    """Effect of regime and income on a country's rejection rate over the years, where a visa is required.

    Lasting differences between countries and shifts common to all in a year
    are taken out; standard errors are clustered by country.  Both effects are
    NULL if the data do not determine them.
    """
    terms = ["polity2", "gdp_pp_pc"]
    years = range(C.PANEL_FIRST_YEAR, C.PANEL_LAST_YEAR + 1)
    fit = fit_fixed_effects(frames.where("selected = 1"), "country_iso3", "year", years, "rejection_rate", terms)
    none = [None] * len(terms)
    data = [(term, b, se, fit.n, fit.units) for term, b, se in zip(terms, fit.estimate or none, fit.std_error or none)]
    return spark.createDataFrame(data, "term string, estimate double, std_error double, n bigint, countries bigint")


# Reference SQL (DuckDB dialect) over the input tables registered as views
# under their own names: an independent statement of the jobs above, used by
# the tests.

REGIME_SCORES_ISO3_SQL = r"""
WITH ov(ccode, iso3c) AS (VALUES (342, 'SRB'), (348, 'MNE'), (525, 'SSD'), (529, 'ETH'), (818, 'VNM'))
SELECT r.ccode, r.year, r.polity2, ov.iso3c FROM regime_scores r JOIN ov USING (ccode)
UNION ALL
SELECT r.ccode, r.year, r.polity2, c.iso3c
FROM regime_scores r LEFT JOIN countries c ON c.cown = r.ccode
WHERE r.ccode NOT IN (SELECT ccode FROM ov) OR r.ccode IS NULL
"""
