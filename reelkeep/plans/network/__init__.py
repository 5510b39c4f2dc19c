"""Graph analytics jobs on people and titles linked by credits."""
