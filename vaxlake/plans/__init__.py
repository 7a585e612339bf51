"""Reports, layer jobs and runnable jobs built from the operators."""
