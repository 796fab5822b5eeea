import random
import re
from collections import Counter

from tests.llm.corpus import (
    documents,
    frame,
    generate_words,
    split_words,
    text,
    with_conflicting_columns,
)
from tests.support import to_multiset, values
from tillhouse.llm import quality_rules as rules


def measured(value: str | None) -> tuple[int, ...]:
    words = split_words(value)
    lines = [line for line in (value or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", value or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_signals_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "b\n",
        "b\n",
        "\n",
        "😀#\xa0<\t",
        "\r\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        "a " * 9,
        f"{text(0, 60_000)} {text(0, 99)}",
    ]
    docs = documents(spark, [(None, value) for value in texts])
    signals_df = rules.compute_quality_signals(
        with_conflicting_columns(docs, "n_words failure_bits kept")
    )
    actual = values(
        signals_df,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == list(map(measured, texts))
    plan = signals_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_low_quality_texts_fail_expected_rules(spark):
    # The low-quality examples are synthetic.
    words = generate_words(0, 40)
    cases = {
        text(0, 20): ((), True),
        text(0, 19): (["too_few_words"], False),
        None: (["too_few_words"], False),
        f"{text(0, 85)} {text(0, 15)}": ((), True),
        f"{text(0, 84)} {text(0, 15)}": (["repeated_passages"], False),
        "# ".join(words): (["mostly_symbols", "many_symbols"], False),
        text(0, 40).upper(): (["shouting"], False),
        " ".join(sorted(words[:5] * 8)): (["few_distinct_words"], False),
        "...\n".join(words): (["cut_off_lines"], True),
        " 12345...\n".join(words): (["cut_off_lines", "few_letters"], False),
    }
    result_df = rules.apply_policy(
        rules.compute_quality_signals(documents(spark, enumerate(cases)))
    )
    assert values(result_df, "failure_bits", "kept") == [
        (rules.rule_mask(failed_rules), is_kept)
        for failed_rules, is_kept in cases.values()
    ]


def test_ablations_and_policy_comparison_are_computed_from_failure_bits(spark):
    failures = [
        [],
        ["shouting"],
        ["shouting", "too_few_words"],
        ["bullet_list", "few_letters"],
    ]
    rows = [
        (rules.rule_mask(failed_rules), 10**i)
        for i, failed_rules in enumerate(failures)
    ]
    signals_df = frame(spark, rows, "failure_bits long, n_words long")
    ablations = {
        row[0]: row[1:] for row in rules.compute_rule_ablations(signals_df).collect()
    }
    assert ablations.keys() == rules.RULES.keys()
    assert ablations["shouting"] == (2, 1, 10, 0)
    assert ablations["too_few_words"] == (1, 0, 0, rules.RULE_BITS["shouting"])
    assert ablations["bullet_list"] == (1, 1, 1000, rules.RULE_BITS["few_letters"])
    assert ablations["repeated_lines"] == (0, 0, 0, None)
    comparison_df = rules.compare_policies(
        signals_df, rules.BASE_POLICY, rules.STANDARD_POLICY
    )
    assert set(to_multiset(comparison_df)) == {
        (True, True, 1, 1),
        (True, False, 2, 1010),
        (False, False, 1, 100),
    }


def test_empty_input_returns_no_rows(spark):
    signals_df = rules.compute_quality_signals(documents(spark, []))
    assert (
        rules.apply_policy(signals_df).collect()
        == rules.compute_rule_ablations(signals_df).collect()
        == []
    )
