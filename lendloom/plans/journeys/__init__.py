"""Customer app activity and marketing touchpoints between an offer and its take-up."""
