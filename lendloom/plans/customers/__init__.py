"""Customer onboarding, profiles and identity resolution across core systems."""
