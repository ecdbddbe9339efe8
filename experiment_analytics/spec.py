"""Analysis settings of one experiment.

An :class:`ExperimentSpec` holds the literals an analysis needs: which experiment,
which arm is control and which is treatment, the exclusive end of the attribution
window, the event type that counts as activity and the activation cutoff that
splits existing from new accounts. Times are wall-clock strings without a zone;
they are compared with ``timestamp_ntz`` columns.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ExperimentSpec:
    experiment: str
    control: str = "control_group"
    treatment: str = "test_group"
    end: str = "2014-07-01 00:00:00"
    event_type: str = "engagement"
    cutoff: str | None = "2014-06-01 00:00:00"

    def with_(self, **changes) -> "ExperimentSpec":
        return replace(self, **changes)


# The publisher redesign test: June 2014, existing accounts activated before June 1.
PUBLISHER_UPDATE = ExperimentSpec(experiment="publisher_update")

# The digest test compares its test arm with a holdout arm and closes on June 20.
INBOX_DIGEST_HOLDOUT = ExperimentSpec(
    experiment="inbox_digest",
    control="holdout",
    treatment="test_group",
    end="2014-06-20 00:00:00",
    cutoff="2014-05-15 00:00:00",
)

# The onboarding checklist test: new accounts, onboarding events, closes on July 15.
ONBOARDING_CHECKLIST = ExperimentSpec(
    experiment="onboarding_checklist",
    end="2014-07-15 00:00:00",
    event_type="onboarding",
    cutoff=None,
)

# Event names of the headline metrics.
LOGIN = "login"
SEND_MESSAGE = "send_message"
