"""Test tariff parsing and validation."""

import json
from dataclasses import asdict

import pytest

from tiffin.tariff import STANDARD_TARIFF, Tariff

TARIFF_FIELDS = asdict(STANDARD_TARIFF)


def test_json_numbers_are_parsed_as_exact_decimals():
    assert Tariff.from_json(json.dumps(TARIFF_FIELDS, default=float)) == STANDARD_TARIFF


@pytest.mark.parametrize(
    "flaw",
    [
        {"fee_share": 25},
        {"tiers": []},
        {"tiers": TARIFF_FIELDS["tiers"][1:]},
        {"tiers": TARIFF_FIELDS["tiers"][::-1]},
        {"tiers": [*TARIFF_FIELDS["tiers"], TARIFF_FIELDS["tiers"][-1]]},
    ],
)
def test_invalid_tariff_is_rejected(flaw):
    with pytest.raises(ValueError):
        Tariff.from_json(json.dumps({**TARIFF_FIELDS, **flaw}, default=float))
