"""Fee and courier pay rates used by both data marts."""

import json
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class TariffTier:
    """Courier pay for a monthly average rating of ``min_rating`` or higher: ``share`` of each order, at least ``floor``."""

    min_rating: Decimal | None
    share: Decimal
    floor: Decimal


@dataclass(frozen=True)
class Tariff:
    """The platform's share of an order, the courier's share of a tip, and the pay tiers in ascending order."""

    fee_share: Decimal
    tip_share: Decimal
    tiers: tuple[TariffTier, ...]

    def __post_init__(self):
        thresholds = [tier.min_rating for tier in self.tiers]
        if thresholds != [None, *sorted(set(thresholds) - {None})]:
            raise ValueError(
                "the first tier must have no min_rating, and each further one a higher min_rating"
            )
        if not all(
            0 <= share <= 1
            for share in (
                self.fee_share,
                self.tip_share,
                *[tier.share for tier in self.tiers],
            )
        ):
            raise ValueError("a share must lie between 0 and 1")

    @classmethod
    def from_json(cls, text: str) -> "Tariff":
        """Parse a tariff from a JSON object with the same fields, reading numbers as exact decimals."""
        config = json.loads(text, parse_float=Decimal, parse_int=Decimal)
        return cls(
            **{
                **config,
                "tiers": tuple(TariffTier(**tier) for tier in config.get("tiers", ())),
            }
        )


STANDARD_TARIFF = Tariff(
    fee_share=Decimal("0.25"),
    tip_share=Decimal("0.95"),
    tiers=(
        TariffTier(min_rating=None, share=Decimal("0.05"), floor=Decimal("100")),
        TariffTier(
            min_rating=Decimal("4"), share=Decimal("0.07"), floor=Decimal("150")
        ),
        TariffTier(
            min_rating=Decimal("4.5"), share=Decimal("0.08"), floor=Decimal("175")
        ),
        TariffTier(
            min_rating=Decimal("4.9"), share=Decimal("0.10"), floor=Decimal("200")
        ),
    ),
)
