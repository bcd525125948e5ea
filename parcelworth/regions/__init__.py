"""Per-region pipelines that transform raw extracts into one table of geocoded market sales."""

from collections.abc import Sequence

from parcelworth.regions import dc, fairfax, nyc, nys, wake
from parcelworth.regions.base import Region

REGIONS = {
    module.REGION.name: module.REGION for module in (dc, fairfax, nyc, nys, wake)
}

# Regions whose extracts include property attributes. These run by default.
MODELLED_REGIONS = ("dc", "fairfax", "nyc", "wake")


def resolve_regions(regions: Sequence[str | Region]) -> list[Region]:
    """Resolve built-in region names to `Region` objects and deduplicate the result by name."""
    resolved = [
        REGIONS.get(region, region) if isinstance(region, str) else region
        for region in regions
    ]
    if unknown := [region for region in resolved if isinstance(region, str)]:
        raise ValueError(f"Unknown regions: {', '.join(unknown)}")
    return list({region.name: region for region in resolved}.values())
