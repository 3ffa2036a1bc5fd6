"""Link museum specimens to the people who collected them and the trips they were collected on."""

__version__ = "0.2.0"
