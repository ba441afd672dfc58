"""Pseudorandom codes that are unique by construction, so no collision retries are needed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import literal, named_columns
from tallyhouse.functions.draws import RandomDraws
from tallyhouse.operators.ranking import ranked

SCRAMBLE_STEPS = 3


@dataclass(frozen=True)
class CodeFormat:
    """Code layout: a prefix followed by a fixed number of letters (A-Z), then digits."""

    prefix: str = "PX"
    letters: int = 5
    digits: int = 2

    @property
    def capacity(self) -> int:
        return 26**self.letters * 10**self.digits

    def with_codes(
        self, df: DataFrame, serial: str, code_column: str, seed: int
    ) -> DataFrame:
        """Add `code_column`, mapping each `serial` number below the capacity to a distinct code.

        Uses a Feistel network: the serial is split in two, and each round offsets each half by a hash
        of the other. Every round is invertible, so the mapping is a permutation of the code space.
        """
        high_size = 26 ** ((self.letters + 1) // 2)
        low_size = self.capacity // high_size
        serial = f"if({serial} BETWEEN 0 AND {self.capacity - 1}, {serial}, raise_error('the codes have run out'))"
        permuted = df.select(
            "*",
            *named_columns(
                _high=f"{serial} DIV {low_size}", _low=f"{serial} % {low_size}"
            ),
        )
        for round_index in range(SCRAMBLE_STEPS):
            for half, other_half, modulus in (
                ("_high", "_low", high_size),
                ("_low", "_high", low_size),
            ):
                offset = RandomDraws(other_half, seed=seed).integer(
                    f"{half} {round_index}", 0, modulus - 1
                )
                permuted = permuted.selectExpr(
                    *df.columns,
                    other_half,
                    f"({half} + {offset}) % {modulus} AS {half}",
                )
        code_index = f"(_high * {low_size} + _low)"
        letters = [
            f"chr(65 + {code_index} DIV {10**self.digits * 26**position} % 26)"
            for position in range(self.letters)
        ]
        digits = f"lpad(CAST({code_index} % {10**self.digits} AS STRING), {self.digits}, '0')"
        code = " || ".join([literal(self.prefix), *letters, digits])
        return permuted.selectExpr(*df.columns, f"{code} AS {code_column}")


def with_unique_codes(
    df: DataFrame,
    code_column: str,
    existing: DataFrame,
    fmt: CodeFormat,
    draws: RandomDraws,
) -> DataFrame:
    """Add `code_column` with unique codes that do not appear in the same column of `existing`.

    With n rows and t existing codes, at most t of the permutation's first n + t codes collide, leaving
    one for each row. Raises `ValueError` if the format has fewer available codes than there are rows.
    """
    indexed_rows = ranked(df, draws.key).drop("row_count")
    row_count = indexed_rows.count()
    candidate_count = row_count + existing.count()
    candidates = fmt.with_codes(
        df.sparkSession.range(min(candidate_count, fmt.capacity)),
        "id",
        code_column,
        draws.seed,
    )
    available_codes = ranked(
        candidates.join(
            existing.select(code_column).distinct(), code_column, "left_anti"
        ),
        ["id"],
    )
    if candidate_count > fmt.capacity and available_codes.count() < row_count:
        raise ValueError(
            f"{fmt} has too few free codes for {row_count} rows; use more letters or digits"
        )
    return indexed_rows.join(
        available_codes.select("position", code_column), "position"
    ).select(*df.columns, code_column)
