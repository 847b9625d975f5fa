"""Sentence trace, term grounding and the lexical judge on made-up drafts."""

from casereports.operators import claims

DRAFT_SCHEMA = ("draft_id bigint, run_id string, dataset_id string, report_id string, section_id string, "
                "generated_at timestamp, evidence_json string, generated_text string, error string")


def drafts(spark, rows):
    # Made-up drafts for the test.
    return spark.createDataFrame(
        [(i, "r", "d", "rep", "s", None, packet, text, None) for i, (packet, text) in enumerate(rows)], DRAFT_SCHEMA
    )


def test_term_grounding(spark):
    vocab = spark.createDataFrame(
        [(" Nausea ",), ("Acute kidney injury",), ("Rash",), ("rash",), ("Covid-19",), ("Fièvre",), ("???",)],
        "patient_reaction_reactionmeddrapt string",
    )
    vocabulary = claims.reaction_vocabulary(vocab)
    packet = '{"top_reactions": {"NAUSEA": 4, "x": "Acute Kidney Injury "}}'
    texts = [
        (packet, "Nausea and acute kidney injury were common; rashes were not."),
        (packet, "A RASH, then covid-19 and fièvres; nausea2 excluded."),
        (packet, "Covid-19x and fievre do not count."),
        (packet, "Reported as ??? by the site."),
    ]
    rows = claims.term_grounding(drafts(spark, texts), vocabulary).collect()
    assert sorted((r.draft_id, r.term) for r in rows) == [(1, "covid-19"), (1, "rash"), (3, "???")]


def test_judge(spark):
    packet = '{"top_reactions": {"Nausea": 4, "Headache": 2}}'
    rows = claims.judge_sections(drafts(spark, [(packet, "Nausea and headache were reported."),
                                                (packet, "Nausea was common. Liver failure rose sharply."),
                                                (packet, None)])).collect()
    got = {r.draft_id: (r.n_sentences, r.n_supported, r.claims_supported, r.judged_grounded) for r in rows}
    assert got == {0: (1, 1, True, True), 1: (2, 1, False, False), 2: (0, 0, True, True)}
