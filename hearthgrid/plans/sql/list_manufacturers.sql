SELECT manufacturer FROM manufacturer
