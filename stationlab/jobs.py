"""Ready-to-run jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``:
``asos_reports`` (the raw feed) and the request tables ``history_requests``,
``map_requests``, ``cluster_runs`` and ``cluster_seeds``.  Jobs that write
tables put them in a new folder under the session's shared checkpoint
folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators import (
    audit,
    bias,
    climate,
    gap_fill,
    history,
    ingest,
    kmeans,
    kriging,
    periods,
    regimes,
    sampling,
)
from stationlab.operators.upsert import upsert_minute as upsert_minute_rows
from stationlab.schema import INDICATORS, STORED_COLUMNS, TIME_PARTS
from stationlab.session import checkpoint_root, work_dir
from stationlab.sources import feed as sources
from stationlab.sources import layouts
from stationlab.sources.csv_lines import load_csv_lines
from stationlab.sources.latest import MEASURES, latest_rows
from stationlab.sources.store import is_folder
from stationlab.streaming import feed_stream


def stored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.storage_rows(sources.read_feed(spark, tables_dir))


def station_minute_rows(spark: SparkSession, tables_dir: str, columns=STORED_COLUMNS, only=None) -> DataFrame:
    return latest_rows(spark, tables_dir, "station_minute", columns, only)


def location_hour_rows(spark: SparkSession, tables_dir: str, columns=STORED_COLUMNS, only=None) -> DataFrame:
    return latest_rows(spark, tables_dir, "location_hour", columns, only)


def minute_rows(spark: SparkSession, tables_dir: str, columns=STORED_COLUMNS, only=None) -> DataFrame:
    return latest_rows(spark, tables_dir, "minute", columns, only)


# ---------------------------------------------------------------- ingest


def parse_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed observations of every accepted feed line."""
    return ingest.parse_reports(sources.read_feed(spark, tables_dir))


def rejected_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines the loader cannot accept, with the reason."""
    return ingest.rejected_reports(sources.read_feed(spark, tables_dir))


def field_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damaged numeric fields of accepted lines."""
    return ingest.field_errors(sources.read_feed(spark, tables_dir))


def ingest_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, accepted, rejected and damaged per downloaded file."""
    return ingest.ingest_file_counts(sources.read_feed(spark, tables_dir))


def storage_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines projected onto the 27 stored columns."""
    return stored_rows(spark, tables_dir)


def first_accepted_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trial load: the first 1000 accepted lines in feed order."""
    return ingest.first_accepted_reports(sources.read_feed(spark, tables_dir), 1000)


# ---------------------------------------------------------------- upserts


def upsert_station_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last line in feed order per station and minute."""
    return station_minute_rows(spark, tables_dir)


def upsert_location_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last line in feed order per location and hour."""
    return location_hour_rows(spark, tables_dir)


def upsert_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last line in feed order per minute, across stations."""
    return minute_rows(spark, tables_dir)


# ---------------------------------------------------------------- history


def _history(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The history requests, and the rows of the stations that they name."""
    requests = sources.read_table(spark, tables_dir, sources.HISTORY_REQUESTS)
    return requests, station_minute_rows(spark, tables_dir, INDICATORS, only=requests.select("station_id"))


def station_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capped, null-free history of each history request."""
    return history.station_history_rows(*_history(spark, tables_dir))


def monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statistics of each history request."""
    return history.monthly_stats(history.request_months(*_history(spark, tables_dir)))


def seasonal_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal statistics of each history request, all years pooled."""
    return history.seasonal_stats(history.request_months(*_history(spark, tables_dir)))


def year_month_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2001-2009 year by month grid of monthly means per history request."""
    requests, rows = _history(spark, tables_dir)
    return history.year_month_matrix(requests, history.monthly_stats(history.request_months(requests, rows)))


def history_request_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each history request can be answered, and why not."""
    requests, rows = _history(spark, tables_dir)
    return history.history_request_status(requests, history.request_months(requests, rows))


def station_indicator_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statistics of every history request; seasonal statistics,
    the year by month grid and request status are written beside them."""
    from stationlab.plans.station_history import station_indicator_history as run

    return run(spark, tables_dir).monthly


# ---------------------------------------------------------------- regimes


def _runs_and_seeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    runs = sources.read_table(spark, tables_dir, sources.CLUSTER_RUNS)
    seeds = sources.read_table(spark, tables_dir, sources.CLUSTER_SEEDS)
    return runs, seeds


def _run_reports(spark: SparkSession, tables_dir: str, runs: DataFrame) -> DataFrame:
    """The station-minute table of the months that the runs ask about."""
    return station_minute_rows(spark, tables_dir, MEASURES, only=periods.run_months(runs))


def _run_minutes(spark: SparkSession, tables_dir: str, runs: DataFrame) -> DataFrame:
    """The minute table of the months that the runs ask about."""
    return minute_rows(spark, tables_dir, MEASURES, only=periods.run_months(runs))


class _RegimeInputs:
    """The minute table, valid runs and training rows of one job, each
    materialised once in the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, reports: DataFrame | None = None):
        """reports may hold the station-minute rows of the runs' months.  The last line
        of a minute is also the last of its station, so the minute table comes from them."""
        checkpoint_root(spark)
        self.runs, self.seeds = _runs_and_seeds(spark, tables_dir)
        minute = _run_minutes(spark, tables_dir, self.runs) if reports is None else upsert_minute_rows(reports)
        self.minute = minute.checkpoint()
        found = periods.candidates(self.runs, self.seeds, self.minute).checkpoint()
        self.valid = periods.valid_runs(self.runs, self.seeds, self.minute, found).checkpoint()
        self.training = periods.training_rows(self.runs, self.seeds, self.minute, found).checkpoint()
        self.seed_centres = self.seeds.join(self.valid.select("run_id"), "run_id").select(
            "run_id", "cluster_id", F.col("seed").cast("array<double>").alias("centre")
        )

    def train(self):
        return kmeans.train(self.training, self.seed_centres, ["run_id"])


def period_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute-table rows in each clustering run's period."""
    runs, _ = _runs_and_seeds(spark, tables_dir)
    return periods.period_rows(runs, _run_minutes(spark, tables_dir, runs))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training observations of every valid clustering run."""
    runs, seeds = _runs_and_seeds(spark, tables_dir)
    return periods.training_rows(runs, seeds, _run_minutes(spark, tables_dir, runs))


def cluster_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each clustering run can be trained, and why not."""
    runs, seeds = _runs_and_seeds(spark, tables_dir)
    return periods.run_status(runs, seeds, _run_minutes(spark, tables_dir, runs))


def nearest_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training row's nearest seed centre."""
    r = _RegimeInputs(spark, tables_dir)
    a = kmeans.assign(r.training, r.seed_centres, ["run_id"])
    return a.select("run_id", *TIME_PARTS, "cluster_id", "distance")


def first_pass_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member counts and centres after one update from the seeds."""
    r = _RegimeInputs(spark, tables_dir)
    centres, _ = kmeans.first_pass(r.training, r.seed_centres, ["run_id"])
    return centres


def first_pass_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest centre move of the first update, and whether it converged."""
    r = _RegimeInputs(spark, tables_dir)
    _, stats = kmeans.first_pass(r.training, r.seed_centres, ["run_id"])
    return stats


def kmeans_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trained centres, member counts and passes of every valid run."""
    centres, _ = _RegimeInputs(spark, tables_dir).train()
    return centres


def kmeans_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest centre move and assignment cost of every pass."""
    _, trace = _RegimeInputs(spark, tables_dir).train()
    return trace


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squares of each trained run."""
    r = _RegimeInputs(spark, tables_dir)
    centres, _ = r.train()
    return kmeans.nearest_cost(r.training, centres, ["run_id"])


def kmeans_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of training each run with its first j seeds, j = 1..k."""
    r = _RegimeInputs(spark, tables_dir)
    js = r.valid.select("run_id", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("j"))
    seeds = r.seed_centres.join(js, "run_id").filter(F.col("cluster_id") < F.col("j"))
    blocks = kmeans.point_blocks(r.training, ["run_id"]).checkpoint()
    centres = kmeans.train_blocks(blocks, seeds, ["run_id", "j"])[0].checkpoint()
    passes = centres.groupBy("run_id", "j").agg(F.max("passes").alias("passes"))
    return passes.join(kmeans.block_costs(blocks, centres, ["run_id", "j"]), ["run_id", "j"]).select(
        "run_id", F.col("j").cast("int").alias("j"), "passes", "cost"
    )


def rounded_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trained centres rounded to two decimals, with legend lines."""
    r = _RegimeInputs(spark, tables_dir)
    centres, _ = r.train()
    return regimes.rounded_centres(centres, r.valid)


def kmeans_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centres keyed by indicator name, with member counts, per run."""
    r = _RegimeInputs(spark, tables_dir)
    centres, _ = r.train()
    return regimes.kmeans_summary(centres, r.valid)


def location_month_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean indicator vector per location and month of each valid run."""
    r = _RegimeInputs(spark, tables_dir)
    return regimes.location_month_means(r.valid, r.minute)


def location_month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seen location in every period month, empty where no data."""
    r = _RegimeInputs(spark, tables_dir)
    return regimes.location_month_spine(r.valid, regimes.location_month_means(r.valid, r.minute))


def cluster_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regime label of every location-month of every valid run."""
    from stationlab.plans.regime_map import regime_map

    return regime_map(spark, tables_dir).labels


def clusters_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regimes present per run and month, with legends."""
    from stationlab.plans.regime_map import regime_map

    return regime_map(spark, tables_dir).per_month


def mercator_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled locations on the cluster map's Mercator plane."""
    from stationlab.plans.regime_map import regime_map

    return regimes.mercator_locations(regime_map(spark, tables_dir).labels)


def kmeans_label_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station report of a run's period scored against its regimes."""
    checkpoint_root(spark)
    runs, _ = _runs_and_seeds(spark, tables_dir)
    reports = _run_reports(spark, tables_dir, runs).checkpoint()
    r = _RegimeInputs(spark, tables_dir, reports)
    centres, _ = r.train()
    return regimes.label_reports(r.valid, reports, centres)


def uniform_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly k uniformly drawn training rows per valid run (fixed seed)."""
    r = _RegimeInputs(spark, tables_dir)
    s = sampling.sample_k(r.training, r.valid.select("run_id", "k", "rows"), "run_id", list(TIME_PARTS))
    return s.select("run_id", *TIME_PARTS, "features")


def kmeans_random_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means seeded with k uniformly drawn training rows per run."""
    r = _RegimeInputs(spark, tables_dir)
    s = sampling.sample_k(r.training, r.valid.select("run_id", "k", "rows"), "run_id", list(TIME_PARTS))
    seeds = s.select("run_id", F.col("sample_rank").cast("int").alias("cluster_id"), F.col("features").alias("centre"))
    centres, _ = kmeans.train(r.training, seeds, ["run_id"])
    return centres


# ---------------------------------------------------------------- maps


def _map_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    checkpoint_root(spark)
    requests = sources.read_table(spark, tables_dir, sources.MAP_REQUESTS)
    rows = location_hour_rows(spark, tables_dir, INDICATORS, only=requests.select("year", "month", "day", "hour"))
    points = kriging.snapshot_points(requests, rows)
    return requests, points


def hour_snapshot_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting locations and values of each map request's hour and area."""
    return _map_inputs(spark, tables_dir)[1]


def snapshot_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point count, value range and padded bounds of each snapshot."""
    return kriging.snapshot_extent(_map_inputs(spark, tables_dir)[1])


def station_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and half squared difference of every snapshot point pair."""
    return kriging.station_pairs(_map_inputs(spark, tables_dir)[1])


def empirical_variogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned empirical semivariogram of each snapshot."""
    return kriging.empirical_variogram(_map_inputs(spark, tables_dir)[1])


def variogram_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted Gaussian variogram of each snapshot."""
    return kriging.variogram_fit(kriging.empirical_variogram(_map_inputs(spark, tables_dir)[1]))


def kriging_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 0.1 degree grid of every map request."""
    return kriging.kriging_grid(sources.read_table(spark, tables_dir, sources.MAP_REQUESTS))


def mercator_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cells projected onto the map's Mercator plane."""
    return kriging.mercator_grid(kriging_grid(spark, tables_dir))


def kriging_given_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kriging estimates and variances for requests with their own model."""
    requests, points = _map_inputs(spark, tables_dir)
    points = points.checkpoint()
    return kriging.krige_grid(kriging.given_models(requests), points, requests)


def contour_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contour band of each kriged cell of requests with their own model."""
    requests, points = _map_inputs(spark, tables_dir)
    points = points.checkpoint()
    cells = kriging.krige_grid(kriging.given_models(requests), points, requests)
    return kriging.contour_bands(cells, kriging.snapshot_extent(points)).select("request_id", "cell_id", "band")


def map_request_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each map request can be drawn, and with which model."""
    requests, points = _map_inputs(spark, tables_dir)
    return kriging.map_request_status(requests, points)


def indicator_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kriged raster with contour bands for every map request."""
    from stationlab.plans.hourly_map import hourly_maps

    return hourly_maps(spark, tables_dir).raster


def kriging_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leave-one-out errors of every supplied variogram."""
    requests, points = _map_inputs(spark, tables_dir)
    return kriging.cross_validation(requests, points.checkpoint())


def kriging_local_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate kriging from each cell's 16 nearest snapshot points."""
    requests, points = _map_inputs(spark, tables_dir)
    points = points.checkpoint()
    fitted = kriging.variogram_fit(kriging.empirical_variogram(points))
    models = kriging.map_models(requests, points, fitted)
    return kriging.krige_local(models, points, requests)


def hourly_indicator_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour and indicator: reporting locations and value range."""
    return kriging.hourly_indicator_extents(location_hour_rows(spark, tables_dir, INDICATORS))


# ---------------------------------------------------------------- record statistics and audits


def all_station_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statistics of every indicator at every station."""
    return climate.all_station_monthly_stats(station_minute_rows(spark, tables_dir, INDICATORS))


def all_station_seasonal_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal statistics of every indicator at every station."""
    return climate.all_station_seasonal_stats(station_minute_rows(spark, tables_dir, INDICATORS))


def station_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month climatology of every indicator at every station."""
    return climate.station_climatology(station_minute_rows(spark, tables_dir, INDICATORS))


def monthly_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-month departures from the station's usual month."""
    return climate.monthly_anomalies(climate.all_station_monthly_stats(station_minute_rows(spark, tables_dir, INDICATORS)))


def approx_distinct_stations_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per month."""
    return climate.approx_distinct_stations_per_month(station_minute_rows(spark, tables_dir, ()))


def approx_station_month_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate temperature median and 90th percentile per station-month."""
    return climate.approx_station_month_quantiles(station_minute_rows(spark, tables_dir, ("tmpf",)))


def late_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines arriving after a later report of the same station."""
    return audit.late_reports(stored_rows(spark, tables_dir))


def station_location_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations reported at more than one location."""
    return audit.station_location_changes(station_minute_rows(spark, tables_dir, ("latitude", "longitude")))


def minute_collision_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports the per-minute layout loses, per year."""
    return audit.minute_collision_loss(station_minute_rows(spark, tables_dir, ()), minute_rows(spark, tables_dir, ()))


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report count, time span, active months and locations per station."""
    return audit.station_coverage(station_minute_rows(spark, tables_dir, ("latitude", "longitude")))


def wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how strongly the wind blows from each point, per station."""
    return climate.wind_rose(station_minute_rows(spark, tables_dir, ("drct", "sknt")))


def metar_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-minute rows with missing values filled from their METAR text."""
    return gap_fill.fill_from_metar(station_minute_rows(spark, tables_dir, (*gap_fill.FILLED, "metar")))


def station_bias_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places that read warmer or colder than their neighbours, month by month."""
    checkpoint_root(spark)
    return bias.station_bias(location_hour_rows(spark, tables_dir, ("tmpf",)).checkpoint())


def duplicate_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-minutes reported more than once, repeats told from corrections."""
    return audit.duplicate_report_audit(stored_rows(spark, tables_dir))


# ---------------------------------------------------------------- stored layouts


def load_station_minute_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the feed into the station-minute table and return it as written."""
    out = out_dir or work_dir(spark, "station-minute")
    return layouts.load_layout(sources.read_feed(spark, tables_dir), out, "station_minute")


def station_history_csv_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load downloaded CSV lines into a station-minute table of their own."""
    lines = sources.read_table(spark, tables_dir, "report_csv_lines")
    return load_csv_lines(lines, out_dir or work_dir(spark, "csv-station-minute"))


def load_location_hour_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the feed into the location-hour table and return it as written."""
    out = out_dir or work_dir(spark, "location-hour")
    return layouts.load_layout(sources.read_feed(spark, tables_dir), out, "location_hour")


def load_minute_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the feed into the minute table and return it as written."""
    out = out_dir or work_dir(spark, "minute")
    return layouts.load_layout(sources.read_feed(spark, tables_dir), out, "minute")


def reload_all_layouts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reload all three layouts from one parse; rows written per layout."""
    out = out_dir or work_dir(spark, "layouts")
    return layouts.reload_all_layouts(sources.read_feed(spark, tables_dir), out)


def incremental_feed_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the files of the feed that are new into a station-minute table; a
    stopped merge takes up where it was, and merging again changes nothing."""
    out = out_dir or work_dir(spark, "merged-station-minute")
    return layouts.incremental_feed_merge(sources.read_feed(spark, tables_dir), out, "station_minute")


# ---------------------------------------------------------------- streams


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = sources.table_path(tables_dir, sources.FEED)
    if is_folder(spark, path):
        return feed_stream.feed_stream(spark, path)
    return feed_stream.feed_stream(spark, tables_dir, file_glob=f"{sources.FEED}.parquet")


def stream_station_minute_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Station-minute table maintained from the feed read as a stream."""
    out = out_dir or work_dir(spark, "stream-station-minute")
    return feed_stream.maintain_layout(_stream(spark, tables_dir), out, "station_minute")


def stream_location_hour_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Location-hour table maintained from the feed read as a stream."""
    out = out_dir or work_dir(spark, "stream-location-hour")
    return feed_stream.maintain_layout(_stream(spark, tables_dir), out, "location_hour")


def stream_minute_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Minute table maintained from the feed read as a stream."""
    out = out_dir or work_dir(spark, "stream-minute")
    return feed_stream.maintain_layout(_stream(spark, tables_dir), out, "minute")


def stream_rejected_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected feed lines quarantined while the feed is read as a stream."""
    out = out_dir or work_dir(spark, "stream-rejected")
    return feed_stream.quarantine(_stream(spark, tables_dir), out)


def stream_file_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running per-file line counts while the feed is read as a stream."""
    out = out_dir or work_dir(spark, "stream-file-counts")
    return feed_stream.file_counts(_stream(spark, tables_dir), out)


def stream_monthly_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly statistics of every station kept current from the stream."""
    out = out_dir or work_dir(spark, "stream-monthly-stats")
    return feed_stream.monthly_stats(_stream(spark, tables_dir), out)
