"""Job options and the fixed business constants of the O&D derivation."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Operating-carrier code of the home airline.  Its legs are "online".
HOME_CARRIER = "EY"

# Mean Earth radius in kilometres used by the haversine formula.
EARTH_RADIUS_KM = 6371.0

# Separator between the journey origin and the leg list of the itinerary.
ORIGIN_SEPARATOR = " "


@dataclass(frozen=True)
class Options:
    """Switches of the O&D derivation.

    home_carrier: carrier code whose legs are reported as online.
    distance_basis: "running" compares the journey distance with the distance
        flown so far at each leg; "journey" compares it with the whole
        journey's flown distance, so all legs of a booking share one test.
    rewrite_endpoints: when True a collapsed leg is labelled with the journey
        pair; when False its label stays the leg's own pair (the legacy output)
        while its distance still becomes the journey distance.
    signed_hemispheres: when True a south or west hemisphere letter (or a
        leading minus) makes a coordinate negative; when False the letters are
        dropped and the degrees keep their own sign (the legacy decoding).
    origin_separator: text between the journey origin and the leg list of the
        journey itinerary; the legacy output used none.
    broadcast_max_bytes: largest table (bytes of its values) that is broadcast
        to the segment joins; a larger one is joined by shuffle instead.
    hot_booking_rows: bookings with more rows are spread over several tasks.
    buckets: parts by booking key that the O&D table is shuffled and stored in;
        writers of whole tables derive it from the table's size.
    bucket_bytes: input bytes a stored bucket is meant for.
    """

    home_carrier: str = HOME_CARRIER
    distance_basis: str = "running"
    rewrite_endpoints: bool = True
    signed_hemispheres: bool = True
    origin_separator: str = ORIGIN_SEPARATOR
    broadcast_max_bytes: int = 256 << 20
    hot_booking_rows: int = 100_000
    buckets: int = 64
    bucket_bytes: int = 1 << 30

    def with_(self, **changes) -> "Options":
        return replace(self, **changes)


DEFAULT = Options()
JOURNEY_BASIS = Options(distance_basis="journey")
AS_WRITTEN = Options(rewrite_endpoints=False, signed_hemispheres=False, origin_separator="")
