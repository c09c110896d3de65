SELECT dimension, label, code FROM categories
