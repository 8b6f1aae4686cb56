"""Jobs that read stored inputs, apply operators and write outputs. Reruns overwrite previous outputs."""
