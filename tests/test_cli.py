"""End-to-end CLI tests against an on-disk landing folder and store."""

import json

import pytest

from tests.support import write_landing_files, read_rows, values, write_rows
from wardlake.cli import main
from wardlake.clock import Clock
from wardlake.reports import REPORTS, ReportInputs
from wardlake.sources.schemas import ACCESS_EVENTS, GROUP_MEMBERS
from wardlake.sources.store import Store

RUN_TIME = "2025-01-01"


def run(store: Store, *args: str, run_time: str = RUN_TIME) -> int:
    return main([*args, "--store", store.root.path, "--run-time", run_time])


@pytest.fixture(scope="module")
def landing(extract, tmp_path_factory) -> str:
    files = {
        row["file_path"]: row["content"] for row in read_rows(extract, "bundle_files")
    }
    return write_landing_files(tmp_path_factory.mktemp("landing"), files)


@pytest.fixture(scope="module")
def built(spark, landing, tmp_path_factory) -> Store:
    """Build a store with all layers populated and a small trained model."""
    store = Store(spark, str(tmp_path_factory.mktemp("built")))
    assert run(store, "refresh", "--source", landing) == 0
    assert run(store, "refresh-model", "--rounds", "3") == 0
    return store


def test_individual_commands_build_and_maintain_layers(store, landing, built, capsys):
    assert run(store, "census", "--source", landing) == 0
    assert "Observation" in capsys.readouterr().out
    assert run(store, "ingest", "--source", landing, "--new-only") == 0
    assert json.loads(capsys.readouterr().out)["20250101_000000"]["bundles_loaded"] > 0
    for command in (
        ["silver"],
        ["gold"],
        ["mask"],
        ["quarantine", "--source", landing],
    ):
        assert run(store, *command) == 0
    assert values(store.gold("patient_features")) == values(
        built.gold("patient_features")
    )

    maintenance_commands = (
        ["merge"],
        ["dedup", "observation"],
        ["purge", "--cut-off", "2022-01-01"],
    )
    for command in (
        *maintenance_commands,
        ["gold", "--incremental"],
        ["register", "--prefix", "steps_"],
    ):
        assert run(store, *command, run_time="2025-01-02") == 0
    remaining_count = store.silver("patient").count()
    assert 0 < remaining_count < built.silver("patient").count()
    assert store.spark.table("steps_gold.patient_summary").count() == remaining_count
    assert (
        store.spark.table("steps_analysts.patient_summary").count() == remaining_count
    )


def test_check_exits_nonzero_on_failure_but_not_on_warning(store, built):
    for name in ("patient_summary", "patient_features"):
        store.table("gold", name).overwrite(
            built.gold(name).filter("age > 0 AND readmitted_30d")
        )
    assert run(store, "check", "gold") == 0
    assert not store.table("quality", "gold").read().filter("status = 'WARN'").isEmpty()
    assert run(store, "check", "gold", "bronze") == 1


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_builds_from_store(built, extract, name):
    input_table = "cohort_features" if name == "feature_drift" else "group_members"
    assert REPORTS[name](
        ReportInputs(built, Clock.at(RUN_TIME), f"{extract}/{input_table}.parquet")
    ).columns


def test_user_grants_are_enforced(built, tmp_path, capsys):
    members_path = tmp_path / "members.parquet"
    groups = {"eve": "data_engineers", "ana": "analysts"}
    rows = ({"user_name": user, "group_name": group} for user, group in groups.items())
    write_rows(members_path, rows, GROUP_MEMBERS)

    def run_as(user: str, *args: str) -> tuple[int, str]:
        return (
            run(built, *args, "--as-user", user, str(members_path)),
            capsys.readouterr().out,
        )

    assert (
        run_as("ana", "read", "bronze.patient")
        == run_as("ana", "report", "grants")
        == (1, "")
    )
    _, summary = run_as("ana", "read", "gold.patient_summary")
    assert "patient_id" in summary and "birth_date" not in summary
    assert "resourceType" in run_as("eve", "read", "bronze.patient")[1]
    for command in (["history"], ["export", "--target", f"{tmp_path}/out"]):
        assert run_as("eve", *command)[0] == 0


def test_model_refresh_records_feature_build_in_audit_log(built):
    audit_df = (
        built.table("governance", "audit_log")
        .read()
        .filter("notes = 'job refresh_model'")
    )
    assert values(audit_df.groupBy("action").count()) == [("READ", 6), ("WRITE", 1)]


def test_saved_report_contains_all_rows(spark, built, tmp_path):
    assert (
        run(built, "report", "contributions", "--output", str(tmp_path / "report")) == 0
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert report_df.count() == 26 * built.silver("patient").count()


def test_individual_commands_train_tune_and_explain_models(store, built):
    store.table("gold", "patient_features").overwrite(built.gold("patient_features"))
    for command in (
        ["train", "--rounds", "1"],
        ["tune", "--depths", "1", "--rounds", "1", "2"],
    ):
        assert run(store, *command) == 0
    assert run(store, "baseline") == run(store, "explain") == 0
    assert values(
        store.table("models", "runs").read(), "run_name", "model_version"
    ) == [
        ("train", 1),
        ("tune", None),
        ("tune", 2),
    ]
    assert store.gold("patient_risk_factors").count() == built.silver("patient").count()


def test_imported_model_supports_scoring_evaluation_and_streaming(
    store, built, extract
):
    features_table = store.table("gold", "patient_features")
    features_table.overwrite(built.gold("patient_features"))
    assert run(store, "import-model", "--source", f"{extract}/model_trees.parquet") == 0
    assert run(store, "score") == run(store, "evaluate") == 0
    assert (
        run(store, "stream", "risk-worklist", "--source", features_table.folder.path)
        == 0
    )

    predicted_df = store.gold("cohort_scores").filter("predicted_readmitted = 1")
    worklist_df = store.table("live", "risk_worklist").read()
    assert values(worklist_df, "patient_id") == values(predicted_df, "patient_id") != []
    assert values(store.table("models", "runs").read(), "run_name") == [("evaluate",)]


def test_access_events_are_logged_and_streamed(store, tiny_extract, tmp_path, capsys):
    events = read_rows(tiny_extract, "access_events")
    write_rows(tmp_path / "events" / "one.parquet", events, ACCESS_EVENTS)
    assert run(store, "audit", "--source", str(tmp_path / "events")) == 0
    assert json.loads(capsys.readouterr().out) == {"log_entries": len(events)}
    assert (
        run(store, "stream", "sensitive-access", "--source", str(tmp_path / "events"))
        == 0
    )
    hourly_counts = values(
        store.table("live", "sensitive_access_hourly").read(), "access_count"
    )
    sensitive_events = [
        event for event in events if event["schema_name"] in ("bronze", "silver")
    ]
    assert sum(count for (count,) in hourly_counts) == len(sensitive_events)


def test_stream_accepts_bronze_table_in_same_store_as_source(built):
    assert (
        run(
            built, "stream", "patients", "--source", built.bronze_folder("Patient").path
        )
        == 0
    )
    live_df = built.table("live", "patient").read()
    assert values(live_df, "patient_id", "mrn") == values(
        built.silver("patient"), "patient_id", "mrn"
    )
