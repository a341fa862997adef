"""Test models against brute-force NumPy references or by their accuracy on held-out data."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tallyvane.models import factors, queries
from tallyvane.models.clusters import cluster_companies
from tallyvane.models.fixed_effects import fit_fixed_effects
from tallyvane.models.predictions import forecast_roic
from tallyvane.models.robust_fit import fit_huber_regression
from tallyvane.models.sectors import impute_sectors
from tallyvane.models.walk_forward import walk_forward_returns
from tallyvane.research.queries import roic_spread_bootstrap
from tallyvane.sources.reports import Reports
from tallyvane.statements.reshape import SHARES
from tests.compare import run_sql_definition, rows
from tests.tables import NOON, write_dataset

KEY = ["company_id", "fiscal_year"]


@pytest.fixture
def reports(tmp_path):
    return Reports(str(tmp_path / "reports"))


@pytest.fixture(scope="module")
def market(samples):
    return str(samples / "sf0.1")


def expected(name, data_dir) -> pd.DataFrame:
    return run_sql_definition(name, data_dir).to_pandas()


def compute_expected_shares(data_dir) -> pd.DataFrame:
    shares = expected("common_size_statements", data_dir).sort_values(KEY)
    return shares.groupby("company_id").last()[list(SHARES)]


def make_shares_df(spark, points):
    pdf = pd.DataFrame(np.array(points, dtype=float), columns=list(SHARES))
    return spark.createDataFrame(
        pdf.reset_index(names="company_id").assign(fiscal_year=2017)
    )


def huber_loss(points, intercept, slope):
    error = np.abs(points["pct_change_fwd"] - intercept - slope * points["roic"])
    return np.where(error <= 0.25, error**2 / 2, 0.25 * (error - 0.125)).mean()


def compute_min_huber_loss(points):
    x = points["roic"].to_numpy()
    y = points["pct_change_fwd"].to_numpy()
    coefs = [0, 0]
    for _ in range(2000):
        weights = 0.25 / np.maximum(np.abs(y - np.polyval(coefs, x)), 0.25)
        coefs = np.polyfit(x, y, 1, w=np.sqrt(weights))
    return huber_loss(points, coefs[1], coefs[0])


def test_huber_regression_minimises_loss(spark, messy):
    rng = np.random.default_rng(0)
    x = rng.uniform(-1, 2, 40)
    edge_cases = {
        "outliers": (x, np.where(np.arange(40) < 4, -5000, 0.3 * x)),
        "far apart": (x, rng.normal(-30, 20, 40)),
        "narrow": (0.5 + x * 1e-6, rng.normal(size=40)),
        "one lever": (
            np.r_[2, 0.1 + x[:14] / 100],
            np.minimum(2, 30 * rng.standard_cauchy(15)),
        ),
        "one roic": (np.full(40, 0.1), x),
        "too few": (x[:9], x[:9]),
    }
    columns = ["sector_name", "roic", "pct_change_fwd"]
    case_pdfs = [
        pd.DataFrame(dict(zip(columns, (name, *xy)))) for name, xy in edge_cases.items()
    ]
    study = pd.concat([expected("finite_study", messy)[columns], *case_pdfs])
    sectors = dict(list(study.fillna("none").groupby("sector_name")))

    fits = fit_huber_regression(spark.createDataFrame(study)).fillna("none").collect()
    assert {fit.sector_name for fit in fits} == {
        name
        for name, points in sectors.items()
        if len(points) >= 10 and name != "one roic"
    }
    for fit in fits:
        points = sectors[fit.sector_name]
        assert fit.observations == len(points)
        assert fit.mean_loss == pytest.approx(
            huber_loss(points, fit.intercept, fit.slope)
        )
        assert fit.mean_loss <= compute_min_huber_loss(points) * (1 + 1e-9)


def test_fixed_effects_match_dummy_variable_regression(spark, messy):
    study = expected("finite_study", messy)
    design = np.column_stack(
        [study["roic"], *[pd.get_dummies(study[key]) for key in KEY]]
    )
    coefs = np.linalg.lstsq(design, study["pct_change_fwd"])[0]
    rss = ((study["pct_change_fwd"] - design @ coefs) ** 2).sum()
    assert tuple(queries.roic_fixed_effects(spark, messy).first()) == pytest.approx(
        (len(study), *study[KEY].nunique(), coefs[0], rss)
    )


def test_fixed_effects_fit_is_null_when_roic_is_collinear_with_effects(spark):
    keys = [(c, y) for c in range(6) for y in range(8) if (c < 3) == (y < 4) and c != y]
    study = spark.createDataFrame(
        [(c, y, 0.1 * c + 0.07 * y * y, float(c * y)) for c, y in keys],
        "company_id bigint, fiscal_year int, roic double, pct_change_fwd double",
    )
    assert tuple(fit_fixed_effects(study).first()) == (len(keys), 6, 8, None, None)


def test_walk_forward_matches_expanding_window_ols(spark, messy, reports):
    study = expected("finite_study", messy).sort_values(KEY, ignore_index=True)
    design = np.c_[
        np.ones(len(study)), study["roic"], np.log(study["avg_invested_capital"])
    ]
    expected_rows = []
    for row, features in zip(study.itertuples(), design):
        train_mask = study["fiscal_year"] < row.fiscal_year
        if train_mask.sum() >= 30:
            coefs = np.linalg.lstsq(
                design[train_mask], study["pct_change_fwd"][train_mask]
            )[0]
            key = (row.company_id, row.fiscal_year)
            expected_rows.append(
                (*key, train_mask.sum(), features @ coefs, row.pct_change_fwd)
            )
    actual = rows(queries.walk_forward_returns(spark, messy, reports.root))
    np.testing.assert_allclose(actual, expected_rows, rtol=1e-8)
    years = pd.read_parquet(reports.path("coefficients"))["fiscal_year"]
    assert sorted(years) == sorted({row[1] for row in expected_rows}) != []


@pytest.mark.parametrize("capital", ["100d", "exp(3 * roic)"])
def test_walk_forward_skips_rank_deficient_years(spark, reports, capital):
    study = spark.range(120).selectExpr(
        "id as company_id",
        "int(2010 + id % 3) as fiscal_year",
        "id / 100 as roic",
        f"{capital} as avg_invested_capital",
        "sin(id) as pct_change_fwd",
    )
    assert walk_forward_returns(study, reports).isEmpty()


def test_bootstrap_confidence_intervals_match_normal_approximation(spark, market):
    study = expected("finite_study", market)
    returns = study.groupby(["fiscal_year", "quintile"])["pct_change_fwd"]
    actual = roic_spread_bootstrap(spark, market).collect()
    assert len(actual) == len({year for year, _ in returns.groups})
    for row in actual:
        top, bottom = (
            returns.get_group((row.fiscal_year, quintile)) for quintile in (5, 1)
        )
        std_error = np.sqrt(
            top.var(ddof=0) / len(top) + bottom.var(ddof=0) / len(bottom)
        )
        assert row[1:4] == pytest.approx(
            (len(top), len(bottom), top.mean() - bottom.mean())
        )
        assert row.std_error == pytest.approx(std_error, rel=0.1)
        assert row.ci_low == pytest.approx(
            row.spread - 1.96 * std_error, abs=0.5 * std_error
        )
        assert row.ci_high == pytest.approx(
            row.spread + 1.96 * std_error, abs=0.5 * std_error
        )


def test_classifier_holdout_auc_is_comparable_to_roic_baseline(spark, market, reports):
    returns = (
        expected("finite_study", market).set_index(KEY).sort_index()["pct_change_fwd"]
    )
    labels = returns > returns.groupby("fiscal_year").transform("median")
    scored = queries.outperformer_classifier(spark, market, reports.root).toPandas()
    scored = scored.set_index(KEY).sort_index()
    assert scored["outperformed"].to_dict() == labels.loc[:, 2014:].to_dict()
    assert scored["probability"].between(0, 1).all()

    def compute_auc(score_col):
        values = scored[score_col].to_numpy()
        pairwise_diffs = (
            values[scored["outperformed"], None] - values[~scored["outperformed"]]
        )
        return (np.sign(pairwise_diffs).mean() + 1) / 2

    assert compute_auc("probability") >= max(compute_auc("roic") - 0.03, 0.5)
    reported = (
        pd.read_parquet(reports.path("quality")).set_index("score")["area"].to_dict()
    )
    assert reported == pytest.approx(
        {col: compute_auc(col) for col in ("probability", "roic")}
    )


def test_forecast_beats_naive_baseline_on_held_out_years(spark, market, reports):
    panel = (
        expected("sector_panel", market).query("-1 <= roic <= 2").set_index(KEY)["roic"]
    )
    forecast = (
        queries.roic_forecast(spark, market, reports.root).toPandas().set_index(KEY)
    )
    assert sorted(forecast.index) == sorted(
        key for key in panel.index if key[1] >= 2014
    )
    next_roic = [
        panel.get((company, year + 1), np.nan) for company, year in forecast.index
    ]
    np.testing.assert_allclose(forecast["next_roic"], next_roic)
    assert forecast["predicted_roic"].between(-1, 2).all()
    errors = forecast[["predicted_roic", "roic"]].sub(forecast["next_roic"], axis=0)
    mse = (errors**2).mean().tolist()
    assert mse[0] < mse[1]
    assert pd.read_parquet(reports.path("quality")).iloc[
        0, 1:
    ].tolist() == pytest.approx(mse)


def test_forecast_has_no_lookahead_bias(spark, tmp_path):
    panel = spark.range(90).selectExpr(
        "id div 9 as company_id",
        "int(2009 + id % 9) as fiscal_year",
        "sin(id) / 2 as roic",
    )
    altered = panel.selectExpr(*KEY, "if(fiscal_year > 2015, 1.9, roic) as roic")
    first, second = (
        rows(forecast_roic(df, Reports(str(tmp_path / name))), *KEY, "predicted_roic")
        for name, df in [("plain", panel), ("altered", altered)]
    )
    assert [row for row in first if row[1] <= 2015] == [
        row for row in second if row[1] <= 2015
    ]
    assert first != second


def test_similar_companies_approximate_exact_nearest_neighbours(spark, market):
    shares = compute_expected_shares(market)
    points = shares.to_numpy()
    nearest = np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[1:6] for point in points]
    )
    actual = queries.similar_companies(spark, market).toPandas()
    distances = actual.pivot(index="company_id", columns="peer_rank", values="distance")
    assert distances.index.equals(shares.index)
    assert np.isclose(distances, nearest).mean() > 0.95


def test_clusters_converge_and_explain_variance(spark, market, reports):
    shares = compute_expected_shares(market)
    actual = queries.company_clusters(spark, market, reports.root).toPandas()
    actual = actual.set_index("company_id").loc[shares.index]
    centroids = shares.groupby(actual["cluster_id"]).mean()
    assert all(
        label == members.index.min() for label, members in actual.groupby("cluster_id")
    )
    assert len(centroids) == 8
    dist = np.linalg.norm(
        shares.to_numpy() - centroids.loc[actual["cluster_id"]].to_numpy(), axis=1
    )
    min_dist = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    np.testing.assert_allclose(actual["distance"], dist)
    assert np.isclose(dist, min_dist).mean() >= 0.98
    assert (dist**2).sum() <= 0.7 * ((shares - shares.mean()) ** 2).sum().sum()
    assert pd.read_parquet(reports.path("clusters"))["size"].sum() == len(shares)


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_up_to_k_distinct_points_form_separate_clusters(spark, reports, distinct):
    points = [[i / 10] * 9 for i in range(distinct)] + [[0] * 9] * 200
    actual = rows(
        cluster_companies(make_shares_df(spark, points), reports),
        "cluster_id",
        "distance",
    )
    assert sorted(set(actual)) == [(cluster, 0.0) for cluster in range(distinct)]


def test_clusters_are_independent_of_partitioning(spark, tmp_path):
    points = make_shares_df(spark, np.random.default_rng(1).uniform(size=(150, 9)))
    first, second = (
        rows(
            cluster_companies(df, Reports(str(tmp_path / name))),
            "company_id",
            "cluster_id",
        )
        for name, df in [("plain", points), ("dealt", points.repartition(5))]
    )
    assert first == second


def test_sector_imputation_beats_majority_class_baseline(spark, market, reports):
    actual = queries.sector_imputation(spark, market, reports.root).toPandas()
    company_ids = set(expected("distinct_companies", market)["company_id"])
    assert sorted(actual["company_id"]) == sorted(
        company_ids & set(compute_expected_shares(market).index)
    )
    labelled = actual.dropna(subset="known_sector")
    assert set(actual["predicted_sector"]) <= set(labelled["known_sector"])
    is_correct = labelled["known_sector"] == labelled["predicted_sector"]
    assert (
        is_correct.mean()
        >= labelled["known_sector"].value_counts(normalize=True).max() + 0.1
    )
    reported = pd.read_parquet(reports.path("accuracy")).set_index("known_sector")[
        "accuracy"
    ]
    accuracy = is_correct.groupby(labelled["known_sector"]).mean()
    assert reported.to_dict() == pytest.approx(accuracy.to_dict())


@pytest.mark.parametrize(
    ("sectors", "possible"),
    [
        (["a", "b"], [{"b"}, {"a"}]),
        (["a", ""], [{None}, {"a"}]),
        (["a", "b", "c", None], [{"b", "c"}, {"a", "c"}, {"a", "b"}, {"a", "b", "c"}]),
    ],
)
def test_sector_imputation_has_no_label_leakage(spark, reports, sectors, possible):
    companies = spark.createDataFrame(
        [(company, sector, NOON) for company, sector in enumerate(sectors)],
        "company_id bigint, sector_name string, loaded_at timestamp",
    )
    shares = make_shares_df(
        spark, [[company / 10] * 9 for company in range(len(sectors))]
    )
    actual = rows(impute_sectors(shares, companies, reports))
    assert all(row[2] in allowed for row, allowed in zip(actual, possible, strict=True))


def test_anomaly_detection_flags_injected_errors_but_not_valid_zeros(spark, tmp_path):
    rng = np.random.default_rng(2)
    lines = []
    injected = {}
    for company in range(60):
        scale = 10 ** rng.uniform(5, 9)
        for year in range(2010, 2018 if company < 50 else 2011):
            for tid in range(1, 9):
                value = int(scale * tid * rng.lognormal(sigma=0.15))
                if tid == 8 and company % 2:
                    value = 0
                elif tid < 8 and rng.random() < 0.02 or (company, tid) == (55, 2):
                    error_type = (
                        "unit_error" if (company + year) % 2 else "zero_filled_gap"
                    )
                    value = (
                        value * 1000
                        if error_type == "unit_error"
                        else rng.choice([0, None])
                    )
                    injected[company, year, tid] = error_type
                key = {
                    "company_id": company,
                    "fiscal_year": year,
                    "statement_type": "bs",
                }
                lines.append(key | {"tid": tid, "value_chosen": value})
    data_dir = write_dataset(
        tmp_path, statement_lines=lines, companies=[{"company_id": 0}]
    )
    actual = (
        queries.statement_anomalies(spark, data_dir).orderBy("anomaly_rank").collect()
    )
    assert {
        (row.company_id, row.fiscal_year, row.tid): row.suspicion for row in actual
    } == injected
    assert [row.anomaly_rank for row in actual] == list(range(1, len(injected) + 1))
    assert all(a.probability >= b.probability for a, b in zip(actual, actual[1:]))


def test_factor_model_separates_systematic_risk_from_injected_roic_premium(
    spark, reports
):
    rng = np.random.default_rng(3)
    num_companies = 150
    num_days = 400
    roic = np.linspace(0, 0.3, num_companies)
    # High-ROIC companies load more on a factor with positive drift and also earn 25% annual alpha.
    loadings = np.c_[0.5 + 3 * roic, rng.normal(size=num_companies)]
    systematic = loadings @ rng.normal([[0.003], [0]], 0.012, size=(2, num_days))
    premium = 0.25 / 252 * (roic[:, None] - 0.15) / 0.24
    log_returns = systematic + premium + rng.normal(scale=0.004, size=systematic.shape)
    company, day = np.nonzero(rng.random(systematic.shape) < 0.7)
    dates = np.datetime64("2017-01-01") + day
    returns = pd.DataFrame(
        {"company_id": company, "price_date": dates.astype(object)}
    ).assign(daily_return=np.expm1(log_returns[company, day]))

    decomposed = factors.decompose_returns(
        spark.createDataFrame(returns), reports, factors=2
    )
    fitted = decomposed.toPandas().sort_values(["company_id", "price_date"])
    np.testing.assert_allclose(fitted["total"], log_returns[company, day], atol=1e-12)
    assert np.corrcoef(fitted["shared"], systematic[company, day])[0, 1] > 0.99

    filings = spark.createDataFrame(
        [(c, 2016, dt.date(2016, 12, 31), 1.0, float(r)) for c, r in enumerate(roic)],
        [*KEY, "filing_date", "avg_invested_capital", "roic"],
    )
    spread = (
        factors.roic_alpha(decomposed, filings)
        .where("portfolio = 'high_minus_low'")
        .first()
    )
    assert spread.alpha == pytest.approx(0.25, abs=0.07)
    assert spread.factor_return > 0.3
    assert spread.t_statistic > 3


def test_single_company_crash_is_unclipped_and_idiosyncratic(spark, reports):
    rng, num_days = np.random.default_rng(5), 60
    log_returns = np.tile(rng.normal(scale=0.02, size=num_days), (40, 1))
    market_return, log_returns[7, 30] = log_returns[7, 30], np.log(0.6)
    company, day = np.indices(log_returns.shape).reshape(2, -1)
    dates = (np.datetime64("2017-01-01") + day).astype(object)
    returns = pd.DataFrame({"company_id": company, "price_date": dates})
    returns = spark.createDataFrame(
        returns.assign(daily_return=np.expm1(log_returns.ravel()))
    )
    crash = (
        factors.decompose_returns(returns, reports, factors=1).orderBy("total").first()
    )
    assert (crash.company_id, np.expm1(crash.total)) == (7, pytest.approx(-0.4))
    assert crash.shared == pytest.approx(market_return, abs=0.01)
