"""Registry of all jobs, keyed by name."""

from tieout import (
    analytics,
    dashboard,
    history,
    ingest,
    investigation,
    learning,
    matching,
    plans,
    quality,
    reports,
    streaming,
)

PACKAGES = (
    ingest,
    matching,
    history,
    reports,
    quality,
    dashboard,
    investigation,
    analytics,
    learning,
    streaming,
    plans,
)

JOBS = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
