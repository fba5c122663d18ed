"""Publishing a search more than once."""

from shelfcast.plans import training_jobs


def test_each_publication_has_its_own_run(spark, tmp_path, monkeypatch):
    # Made-up scores of two trials on one fold; the second trial is closer.
    rows = [(36, 0, 0, 33, 1, 3.0, 3.0, "m0"), (36, 1, 0, 33, 1, 1.0, 1.0, "m1")]
    schema = "shop_id bigint, trial_id int, fold_id int, valid_period int, rows bigint, rmse double, mae double, model_path string"
    scores, out = spark.createDataFrame(rows, schema), str(tmp_path / "out")
    trials = training_jobs.TrainingSettings().trials()
    monkeypatch.setattr(
        training_jobs, "_searched", lambda *args, **kwargs: (training_jobs.Search("search", {t: trials[t] for t in (0, 1)}, scores), out)
    )
    published = [training_jobs.train_and_publish(spark, "").first() for _ in range(2)]
    assert [(r.trial_id, r.mae, r.model_path) for r in published] == [(1, 1.0, "m1")] * 2
    runs = {r.run_id for r in published}
    assert len(runs) == 2
    assert {r.run_id for r in spark.read.parquet(f"{out}/trials").select("run_id").distinct().collect()} == runs
