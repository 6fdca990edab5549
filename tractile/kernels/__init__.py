"""NumPy kernels that the operators apply to one Arrow batch at a time.

Points are complex numbers, ``x + 1j * y``, so they sort by x and then y and subtract as vectors.
"""
