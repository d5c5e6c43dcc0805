"""Rearranging texts so that a left-to-right model learns to fill in a gap (Bavarian et al., 2022).

Two seeded draws pick line boundaries by rank, and the text's learned index (see `rank_index`) turns them into
offsets. The middle between them moves to the end, behind sentinels:

    psm:  <P>prefix<S>suffix<M>middle        spm:  <S>suffix<P>prefix<M>middle

Nothing is shuffled. With stored indexes, every further epoch is cut in built-in expressions alone.
"""

import uuid
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    instr,
    least,
    left,
    lit,
    sha2,
    substr,
    substring,
    when,
)

from issuerbook.functions.control import as_column, let
from issuerbook.functions.text import contains_any
from issuerbook.llm.rank_index import line_count, line_index, offset_at


@dataclass(frozen=True)
class Sentinels:
    """The marks before the three parts. They must not overlap, or a text could run into one and form another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        marks = (self.prefix, self.suffix, self.middle)
        overlaps = (
            other.startswith(one[at:]) or one[at:].startswith(other)
            for (first, one), (second, other) in product(enumerate(marks), repeat=2)
            for at in range(first == second, len(one))
        )
        if not all(marks) or any(overlaps):
            raise ValueError(
                "sentinels must not be empty, and none may begin inside itself or another"
            )


def fill_in_middle(
    docs: DataFrame,
    seed: int = 0,
    percent: int = 50,
    spm_percent: int = 50,
    sentinels: Sentinels = Sentinels(),
    index: Column | str | None = None,
) -> DataFrame:
    """Rearrange `percent` of the texts, `spm_percent` of those with the suffix first.

    Adds `output`, its `form` (`psm`, `spm` or `plain`), `n_lines`, and `prefix_chars` and `middle_chars` in
    code points, which are null for `plain`. `index` is a stored `line_index` of the text; without one it is fitted.

    The draws are the first four 32-bit words of the SHA-256 of `<seed>:<doc_id>`, so repeated rows are cut alike,
    and a null id counts as empty. A null text counts as empty. It stays `plain`, as does a text that holds a
    sentinel. Any part may be empty, and a text of any length is kept whole.
    """
    hidden = uuid.uuid4().hex
    lines = col(f"index_{hidden}")
    draws = [col(f"draw{number}_{hidden}") for number in range(4)]
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    working = {
        f"draw{n}_{hidden}": conv(substring(digest, 8 * n + 1, 8), 16, 10).cast("long")
        for n in range(4)
    }
    working[f"index_{hidden}"] = (
        line_index("text") if index is None else as_column(index)
    )

    text = coalesce("text", lit(""))
    is_plain = (text == "") | contains_any(
        text, sentinels.prefix, sentinels.suffix, sentinels.middle
    )
    form = when(is_plain | (draws[2] % 100 >= percent), "plain").when(
        draws[3] % 100 < spm_percent, "spm"
    )
    ranks = [draw % (line_count(lines) + 1) for draw in draws[:2]]
    first_cut, second_cut = (
        when(col("form") != "plain", offset_at(lines, rank))
        for rank in (least(*ranks), greatest(*ranks))
    )
    return (
        docs.withColumns(working)
        .withColumns({"n_lines": line_count(lines), "form": form.otherwise("psm")})
        .withColumn("prefix_chars", first_cut)
        .withColumn("middle_chars", second_cut - col("prefix_chars"))
        .withColumn("output", _format_fim(text, sentinels))
        .drop(*working)
    )


def restore_text(
    output: Column | str = "output",
    form: Column | str = "form",
    sentinels: Sentinels = Sentinels(),
) -> Column:
    """The text that an output was made from."""
    output, form = as_column(output), as_column(form)

    def rebuilt(lead: str, second: str, order: tuple[int, int, int]) -> Column:
        def in_order(at: Column) -> Column:
            after_lead = lit(len(lead) + 1)
            after_second = at[0] + len(second)
            parts = (
                substr(output, after_lead, at[0] - after_lead),
                substr(output, after_second, at[1] - after_second),
                substr(output, at[1] + len(sentinels.middle)),
            )
            return concat(*(parts[number] for number in order))

        return let(
            array(instr(output, second), instr(output, sentinels.middle)), in_order
        )

    return (
        when(form == "psm", rebuilt(sentinels.prefix, sentinels.suffix, (0, 2, 1)))
        .when(form == "spm", rebuilt(sentinels.suffix, sentinels.prefix, (1, 2, 0)))
        .otherwise(output)
    )


def _format_fim(text: Column, sentinels: Sentinels) -> Column:
    before = col("prefix_chars").cast("int")
    within = col("middle_chars").cast("int")
    prefix = concat(lit(sentinels.prefix), left(text, before))
    middle = concat(lit(sentinels.middle), substr(text, before + 1, within))
    suffix = concat(lit(sentinels.suffix), substr(text, before + within + 1))
    return (
        when(col("form") == "psm", concat(prefix, suffix, middle))
        .when(col("form") == "spm", concat(suffix, prefix, middle))
        .otherwise(text)
    )
