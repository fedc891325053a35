import numpy as np
import pytest

from stratum.llm import mixing
from stratum.llm.mixing import fit_rates, learn_domains, mix_domains
from tests.llm.texts import text


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text(50 + i % 60, i, lang), lang if i % 4 else None, 0) for i, lang in enumerate(["en"] * 240 + ["de"] * 40 + ["fr"] * 20)]
    rows += [(900, text(40, 1, "en") + " " + text(40, 1, "de"), None, 0), (901, None, "en", 0), (902, "", None, 0), (None, text(9, 1), None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, mix int")


@pytest.fixture(scope="module")
def model(docs):
    return learn_domains(docs)


@pytest.mark.parametrize("weights", [None, {"en": 0.2, "de": 0.5, "fr": 0.3}])
def test_expected_tokens_match_the_targets(docs, model, weights):
    rows = mix_domains(docs, model, weights).collect()
    assert len(rows) == 304 and model.domains == ["de", "en", "fr"]
    totals = {d: sum(r.mix.tokens * r.mix.rate * r.mix.shares[d] for r in rows) for d in model.domains}
    targets = weights or dict.fromkeys(model.domains, 1 / 3)
    assert all(totals[d] / sum(totals.values()) == pytest.approx(targets[d], abs=0.002) for d in totals)
    assert all(r.mix.rate >= 0 and abs(r.mix.copies - r.mix.rate) < 1 for r in rows)
    mixed = next(r.mix.shares for r in rows if r.doc_id == 900)
    assert min(mixed["en"], mixed["de"]) > 0.05


def test_no_rate_below_the_lowest(docs, model):
    assert min(r.mix.copies for r in mix_domains(docs, model, lowest=1.0).collect()) == 1


def test_a_domain_without_a_target_goes(docs, model):
    rows = [r for r in mix_domains(docs, model, {"de": 1.0}).collect() if r.mix.shares["en"] > 0.99]
    assert np.mean([r.mix.rate for r in rows]) < 0.05


def test_a_scarce_domain_is_learned(spark):
    rows = [(i, text(30, i, "de" if i < 8 else "en"), "de" if i < 8 else "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_domains(docs, most_examples=500)
    shares = [r.mix.shares["de"] for r in mix_domains(docs.where("doc_id < 16"), model).orderBy("doc_id").collect()]
    assert min(shares[:8]) > 0.9 and max(shares[8:]) < 0.1


def test_a_target_for_an_unknown_domain_is_an_error(docs, model):
    with pytest.raises(ValueError, match="es"):
        mix_domains(docs, model, {"de": 0.5, "es": 0.5})


def test_storing_rates_changes_nothing(docs, model, monkeypatch):
    def rates():
        return {r.doc_id: r.mix.rate for r in mix_domains(docs, model, keep_text=False).collect()}

    expected = rates()
    monkeypatch.setattr(mixing, "STORED_STEPS", 4)
    assert rates() == pytest.approx(expected, abs=1e-9)


def test_targets_out_of_reach_are_an_error(docs, model, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_STEPS", 2)
    with pytest.raises(RuntimeError, match="after 2 steps"):
        mix_domains(docs, model, {"fr": 1.0})


def test_no_documents_and_no_labels(spark, docs, model):
    assert mix_domains(docs.limit(0), model).isEmpty()
    unlabelled = learn_domains(docs.where("lang IS NULL"))
    assert {r.mix.copies for r in mix_domains(docs, unlabelled).collect()} == {1}
    assert fit_rates(spark.createDataFrame([(0.0, [1.0])], "tokens double, shares array<double>"), np.ones(1)) == []
