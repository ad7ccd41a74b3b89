"""The five standard reports, at municipal and national level."""
