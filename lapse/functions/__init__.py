"""Column functions shared by the operators."""

from lapse.functions.names import (
    domain_id,
    has_space,
    name_stem,
    name_suffix,
    round_rank,
)

__all__ = ["domain_id", "has_space", "name_stem", "name_suffix", "round_rank"]
