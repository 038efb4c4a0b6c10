"""Benchmark decontamination: detect documents that contain items from an evaluation benchmark."""
